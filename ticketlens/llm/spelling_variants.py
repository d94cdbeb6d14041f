"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All words within one edit of a word are far more than the corpus
holds, so they are first held against Bloom filters of the vocabulary. Only
those that pass are joined with the vocabulary itself, which removes the false
ones. A filter belongs to one word length, and an edit is looked up only in the
filter of the length it has. Each key lies within one 64-bit block, so a look-up
reads one number.

Filters take two bytes a word. They are broadcast in rounds of at most
``ROUND_BLOCKS`` blocks, so no machine holds more, however large the vocabulary is.
Each pair of near words is generated once: insertions from the longer word,
replacements from the one with the smaller letter.

A word is a run of letters, with A-Z in lower case. Texts that are null or
without letters have no words; repeated rows count each. An empty table gives an
empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_words import mix
from ticketlens.llm.storage import lasting, stored, temporary_tables
from ticketlens.llm.text_slices import slices

LETTERS = r"[A-Za-zÀ-ÿ]+"
HELD_WORDS = 1 << 18
WORDS_PER_BLOCK = 4
ROUND_BLOCKS = 1 << 22  # 32 MB of filters
# Longer words share one filter.
LONGEST_OWN = 64
CELLS = 1 << 18
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_ROWS = "word string, n long"


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """word and n, how often it stands in all texts. Each task adds up before anything is shuffled."""
    pattern = re.compile(letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                # Bytes change the case of A-Z only.
                for part in slices((body.as_py() or "").encode().lower().decode()):
                    counts.update(pattern.findall(part))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(F.col(text)).mapInArrow(count, _WORD_ROWS).groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length and their code points, about ``CELLS`` letters at a time."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for length, places in groups.items():
        step = max(1, CELLS // max(1, length))
        for at in range(0, len(places), step):
            some = places[at:at + step]
            points = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32)
            yield np.array(some), points.reshape(len(some), length)


def _codes(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


def _powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def block_and_bits(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a word's sum lies in a filter of so many blocks, and its four bits there."""
    spread = mix(sums)
    block = ((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (spread & six)
    for shift in (6, 12, 18):
        bits |= one << ((spread >> np.uint64(shift)) & six)
    return block.astype(np.int64), bits


def filter_of(length: int) -> int:
    return min(length, LONGEST_OWN)


def _filter_blocks(vocabulary: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """filter, block and its bits, for all blocks with a word."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch.column(0).to_pylist()):
                number = filter_of(points.shape[1])
                sums = (_codes(points) * _powers(points.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
                block, bits = block_and_bits(sums, sizes[number])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), number), pa.int32()), pa.array(block), pa.array(bits.view(np.int64))],
                    ["filter", "block", "bits"])

    return (vocabulary.select("word").mapInArrow(place, "filter int, block long, bits long")
            .groupBy("filter", "block").agg(F.bit_or("bits").alias("bits")))


def _rounds(sizes: dict[int, int]) -> list[dict[int, tuple[int, int]]]:
    """Which blocks of which filters each round takes: all of them once, ``ROUND_BLOCKS`` at most in a round."""
    rounds, room = [{}], ROUND_BLOCKS
    for number, blocks in sorted(sizes.items()):
        first = 0
        while first < blocks:
            if not room:
                rounds.append({})
                room = ROUND_BLOCKS
            last = min(blocks, first + room)
            rounds[-1][number] = (first, last)
            room -= last - first
            first = last
    return rounds


class _Filters:
    """The part of all filters that one round holds."""

    def __init__(self, sizes: dict[int, int], spans: dict[int, tuple[int, int]], rows: pa.Table):
        self.sizes, self.spans, self.bits = sizes, spans, {}
        number, block, bits = (rows.column(c).to_numpy() for c in ("filter", "block", "bits"))
        for own, (first, last) in spans.items():
            self.bits[own] = np.zeros(last - first, dtype=np.uint64)
            self.bits[own][block[number == own] - first] = bits[number == own].view(np.uint64)

    def may_hold(self, length: int, sums: np.ndarray) -> np.ndarray:
        own = filter_of(length)
        if own not in self.bits:
            return np.zeros(sums.shape, dtype=bool)
        block, bits = block_and_bits(sums, self.sizes[own])
        first, last = self.spans[own]
        inside = (block >= first) & (block < last)
        return inside & (self.bits[own][np.where(inside, block - first, 0)] & bits == bits)


def edits_found(words: list[str], alphabet: np.ndarray, filters: _Filters) -> Iterator[tuple[int, str]]:
    """Place in ``words`` and edit, for all edits that the filters may hold.

    Edits are the words with one letter less, and those with a letter replaced
    by a greater one of ``alphabet``.
    """
    for places, points in _by_length(words):
        length = points.shape[1]
        powers, inverse = _powers(length), _powers(1, _INVERSE)[1]
        parts = _codes(points) * powers[:-1]
        upto = np.cumsum(parts, axis=1, dtype=np.uint64)
        total = upto[:, -1:]
        if filter_of(length - 1) in filters.bits and length > 1:
            # Without letter i, all later ones move one place to the front.
            shorter = upto - parts + (total - upto) * inverse
            first_of_run = np.ones(points.shape, dtype=bool)
            first_of_run[:, 1:] = points[:, 1:] != points[:, :-1]
            for row, i in zip(*np.nonzero(first_of_run & filters.may_hold(length - 1, shorter))):
                word = words[places[row]]
                yield places[row], word[:i] + word[i + 1:]
        if filter_of(length) in filters.bits:
            others = total - parts
            for letter, code in zip(alphabet, _codes(alphabet)):
                found = (points < letter) & filters.may_hold(length, others + code * powers[:-1])
                for row, i in zip(*np.nonzero(found)):
                    word = words[places[row]]
                    yield places[row], word[:i] + chr(letter) + word[i + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near and near_n for all pairs of near words, in both directions. ``vocabulary`` has word and n, each word once."""
    spark = vocabulary.sparkSession
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST_OWN)).alias("own")).count().collect()
    sizes = {r["own"]: -(-r["count"] // WORDS_PER_BLOCK) for r in lengths}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), dtype=np.uint32)
    blocks = stored(_filter_blocks(vocabulary, sizes), "filters")
    found = []
    for spans in _rounds(sizes):
        own = F.lit(False)
        for number, (first, last) in spans.items():
            own |= (F.col("filter") == number) & F.col("block").between(first, last - 1)
        filters = spark.sparkContext.broadcast(_Filters(sizes, spans, blocks.filter(own).toArrow()))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, edits = [], []
                for place, edit in edits_found(batch.column(0).to_pylist(), alphabet, filters.value):
                    places.append(place)
                    edits.append(edit)
                own = batch.take(pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(edits, pa.string())], ["word", "n", "edit"])

        reached = (F.length("word").between(min(spans, default=0), max(spans, default=0) + 1)
                   | (F.length("word") >= LONGEST_OWN))
        found.append(stored(vocabulary.select("word", "n").filter(reached)
                            .mapInArrow(probe, f"{_WORD_ROWS}, edit string"), "edits"))
    real = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.unionByName, found).join(real, F.col("edit") == F.col("near"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, where its forms lead in the end. Each round doubles the steps taken."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("at"), F.col("root").alias("far"))
        longer = stored(ways.join(onward, F.col("root") == F.col("at"), "left")
                        .select("word", F.coalesce("far", "root").alias("root"), F.col("far").isNotNull().alias("moved")),
                        "roots")
        ways = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return ways


def group_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5,
                   times: int = 5) -> DataFrame:
    """The words of all texts with the usual form of each.

    Taken are words of ``least_letters`` letters and ``least_count``
    occurrences or more. A word's form is its near word with the most
    occurrences (of equal ones the first in code-point order), if it has at
    least ``times`` as many as the word itself. Returns word, form (or null), root
    (where forms lead in the end, the word itself without a form), n, n_near and
    form_n.
    """
    with temporary_tables(docs.sparkSession):
        vocabulary = stored(word_counts(docs, text)
                            .filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
        best = near_words(vocabulary).groupBy(F.col("word").alias("of_word")).agg(
            F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("most"))
        usual = -F.col("most.order") >= times * F.col("n")
        formed = stored(vocabulary.join(best, F.col("word") == F.col("of_word"), "left").select(
            "word", F.when(usual, F.col("most.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("most.order")).alias("form_n")), "forms")
        roots = _roots(formed.filter("form is not null")).withColumnRenamed("word", "at")
        return lasting(formed.join(roots, F.col("word") == F.col("at"), "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "variants")
