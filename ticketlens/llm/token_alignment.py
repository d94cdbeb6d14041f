"""Which tokens of two tokenizers stand for the same bytes, and which tokens usually go together.

Both tokenizers cut the same bytes. Tokens that overlap, directly or through
others, form a group; a group ends where tokens of both end. To find the groups,
every token points to the farthest token to the right that overlaps it. Each
round then replaces every pointer by the one it leads to, which doubles its
reach, until all tokens of a group point to its last one. All texts of a batch
are aligned at once.

Each token of one side is linked with each of the other side in its group. How
many documents hold a pair of ids linked is counted over the whole corpus. The
most frequent pairs, ``FREQUENT_PAIRS`` at most, go to every task; all others are joined.

A text that is null or empty, or that a tokenizer does not give back byte by
byte, has no tokens. Pairs are counted once per row, so repeated rows count each.
An empty table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.packing import SPLIT
from ticketlens.llm.storage import lasting, stored, temporary_tables

FREQUENT_PAIRS = 1 << 19
BLOCK_CHARACTERS = 1 << 19
# A pair of ids is one number: the first id above these bits, the second below.
ID_BITS = 20
_WORDS_START = "▁"


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of a text that starts with a space; ``tokens`` has the bytes of each id."""

    encode: Callable[[str], np.ndarray]
    tokens: list[bytes]


def byte_level(rank_file: str) -> Tokenizer:
    """A byte-level vocabulary given as a file of ranks; special tokens in a text are ordinary text."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()), tokens)


def word_pieces(model_file: str) -> Tokenizer:
    """A piece model with byte fallback, which adds the space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace(_WORDS_START, " ").encode() for i in range(model.get_piece_size())]
    return Tokenizer(lambda text: np.array(model.encode(text, num_threads=1), dtype=np.int64), tokens)


def last_overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The last token of each token's group, tokens of b numbered after those of a.

    ``ends`` are the offsets where tokens end; both sides cover the same bytes.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)
    points = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)) if n else over_a,
                             np.searchsorted(ends_a, ends_b)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points
        points = further


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of occurrences of each different id of a group."""
    keys, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), times


def linked_pairs(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray,
                 doc_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, pair of ids and number of links, for each different pair of a document."""
    group_a, ids_a, times_a = _distinct(group_a, ids_a)
    group_b, ids_b, times_b = _distinct(group_b, ids_b)
    sizes = np.bincount(group_b, minlength=len(doc_of_group))
    partners = sizes[group_a]
    a = np.repeat(np.arange(len(ids_a)), partners)
    b = np.arange(len(a)) + np.repeat((np.cumsum(sizes) - sizes)[group_a] - (np.cumsum(partners) - partners), partners)
    pairs, doc, times = ids_a[a] << ID_BITS | ids_b[b], doc_of_group[group_a[a]], times_a[a] * times_b[b]
    order = np.lexsort((pairs, doc))
    pairs, doc, times = pairs[order], doc[order], times[order]
    new = np.ones(len(pairs), dtype=bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return doc[first], pairs[first], np.add.reduceat(times, first) if len(first) else times


class _Aligner:
    """Aligns the texts of a batch, some at a time."""

    COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.sides = [(t, np.array([len(token) for token in t.tokens])) for t in (first, second)]
        # Decimal ids, followed by what separates them from the next one.
        self.names = [f"{i}{mark}" for i in range(max(len(first.tokens), len(second.tokens))) for mark in ",|;"]

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        whole, found = b" " + text.encode(), []
        for tokenizer, _ in self.sides:
            ids = tokenizer.encode(text).astype(np.int64, copy=False)
            if b"".join(map(tokenizer.tokens.__getitem__, ids.tolist())) != whole:
                return none, none
            found.append(ids)
        return found[0], found[1]

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        n = len(texts)
        ids = [self.ids(text) for text in texts]
        docs = [np.repeat(np.arange(n), [len(own[side]) for own in ids]) for side in (0, 1)]
        ids = [np.concatenate([own[side] for own in ids]) for side in (0, 1)]
        ends = [np.cumsum(lengths[own]) for (_, lengths), own in zip(self.sides, ids)]
        last = last_overlapping(*ends)
        is_last = last[:len(ids[0])] == np.arange(len(ids[0]))
        number = np.cumsum(is_last) - 1
        groups = [number[last[:len(ids[0])]], number[last[len(ids[0]):]]]
        doc_of_group = docs[0][is_last]
        sizes = [np.bincount(own, minlength=len(doc_of_group)) for own in groups]
        doc, pairs, times = linked_pairs(groups[0], ids[0], groups[1], ids[1], doc_of_group)
        counts = [np.bincount(docs[0], minlength=n), np.bincount(docs[1], minlength=n),
                  np.bincount(doc_of_group, minlength=n), np.bincount(doc_of_group, sizes[0] * sizes[1], n).astype(np.int64)]
        offsets = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, counts), pa.array(self.described(ids, groups, sizes, counts), pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))],
            [*self.COLUMNS, "groups", "pairs", "times"])

    def described(self, ids: list, groups: list, sizes: list, counts: list) -> list[str]:
        """The groups of each text: a's ids | b's ids, groups separated by semicolons."""
        order = np.zeros(len(ids[0]) + len(ids[1]), dtype=np.int64)
        upto = [np.cumsum(own) for own in sizes]
        for side, before in ((0, upto[1] - sizes[1]), (1, upto[0])):
            place = np.arange(len(ids[side]))
            ends_side = place + 1 == upto[side][groups[side]]
            order[place + before[groups[side]]] = 3 * ids[side] + ends_side * (side + 1)
        names = [self.names[i] for i in order.tolist()]
        ends = np.cumsum(counts[0] + counts[1])
        return ["".join(names[end - own:end])[:-1] for end, own in zip(ends.tolist(), (counts[0] + counts[1]).tolist())]


def align_texts(docs: DataFrame, first: Callable[[], Tokenizer], second: Callable[[], Tokenizer], key: str = "doc_id",
                text: str = "text", at_once: int = BLOCK_CHARACTERS) -> DataFrame:
    """Aligned tokens of every text; about ``at_once`` characters are held at a time.

    Returns key, n_a, n_b, n_groups, n_links, groups (as text: ids of a, "|",
    ids of b; groups separated by ";"), and pairs with times: the different linked
    pairs of ids and how often each is linked.
    """
    kind = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(first(), second())
        for batch in batches:
            texts, at, size = [], 0, 0
            for i, body in enumerate(batch.column(1)):
                texts.append(body.as_py())
                size += len(texts[-1] or "")
                if size > at_once or i + 1 == batch.num_rows:
                    rows = aligner.align(texts)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[at:i + 1], *rows.columns],
                                                     ["key", *rows.schema.names])
                    texts, at, size = [], i + 1, 0

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
            .mapInArrow(align, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                               "pairs array<long>, times array<long>").withColumnRenamed("key", key))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (how many rows hold it linked) and best, whether no other pair of its first id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")),
                    "pair-counts")
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Pairs above a number of documents that at most ``FREQUENT_PAIRS`` reach, sorted, with n and best."""
    level = F.floor(F.log2("n")).cast("int")
    least = 0
    left = FREQUENT_PAIRS
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            least = row["level"] + 1
            break
    rows = counts.filter(level >= least).toArrow()
    pair, n, best = (rows.column(c).to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pair)
    return pair[order], n[order], best[order]


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (see ``align_texts``) without its pairs, but with n_best and count_sum.

    n_best counts a row's links whose pair is the most frequent one of its first
    id; count_sum adds up how many rows hold each link's pair.
    """
    with temporary_tables(aligned.sparkSession):
        rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
        counts = stored(pair_counts(rows), "best-pairs")
        frequent = aligned.sparkSession.sparkContext.broadcast(_frequent(counts))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, counted, best = frequent.value
            for batch in batches:
                sizes = np.diff(batch.column(1).offsets.to_numpy())
                row = np.repeat(np.arange(batch.num_rows), sizes)
                pairs, times = (batch.column(c).flatten().to_numpy() for c in (1, 2))
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                sums = []
                for value in (best, counted):
                    total = np.zeros(batch.num_rows, dtype=np.int64)
                    np.add.at(total, row[here], times[here] * value[at[here]])
                    sums.append(pa.array(total))
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row[~here], minlength=batch.num_rows))])
                rest = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(v[~here]))
                        for v in (pairs, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *sums, *rest],
                                                 ["at", "n_best", "count_sum", "pairs", "times"])

        summed = rows.select("row", "pairs", "times").mapInArrow(
            add_up, "at long, n_best long, count_sum long, pairs array<long>, times array<long>")
        rare = (summed.select("at", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n_times"))))
                .join(counts, "pair")
                .select("at", (F.col("n_times") * F.col("best").cast("long")).alias("n_best"),
                        (F.col("n_times") * F.col("n")).alias("count_sum")))
        totals = (summed.select("at", "n_best", "count_sum").unionByName(rare).groupBy("at")
                  .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
        return lasting(rows.drop("pairs", "times").join(totals, F.col("row") == F.col("at")).drop("row", "at"), "links")
