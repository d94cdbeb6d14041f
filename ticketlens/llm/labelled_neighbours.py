"""Scores documents by their nearest labelled examples, and names these as evidence.

A text becomes a vector of terms, the first five letters of its words, which
stand for the word in its different endings. Terms that tell the two labels
apart have a dimension of their own; all other words share one. Weights are
TF-IDF: the logarithm of the occurrences in the text, times the rarity among all
documents. Nearness is the cosine.

The examples lie in an inverted index cut into blocks. For each term a block
knows its greatest weight, so the best cosine that any of its examples can reach
is known before they are read. A search takes the most promising blocks first and
stops when no other can hold a nearer example; the result is that of comparing
with all of them. Examples with equal vectors are one entry with several votes. A vote
weighs more the nearer it is. A logistic curve, fitted on the examples with
each one's own vote left out, turns the weighted share into a probability.

The examples are at most ``FIT_ROWS`` labelled documents, those with the smallest
hashes of their key, and at most ``MOST_TERMS`` terms are told apart. How rare a term
is comes from all documents, and every document is scored. Null texts and
texts without letters get the share of label 1 among all examples. Repeated
rows get equal scores. Rows without a label are not used. An empty table gives an
empty result; without examples every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.storage import stored, temporary_tables
from ticketlens.llm.text_slices import slices

FIT_ROWS = 20_000
MOST_TERMS = 128
# By how many standard errors the shares of the two labels that hold a term must differ.
LEAST_CONTRAST = 5.0
NEAREST = 15
BLOCK = 64
QUERIES = 1024
EVIDENCE = 3
_NEAR = 1e-3
_ROUNDING = 1e-9
_TERM = re.compile(r"\b[^\W\d_]{1,5}")


def term_counts(text: str | None) -> Counter:
    counts: Counter = Counter()
    for part in slices((text or "").lower()):
        counts.update(_TERM.findall(part))
    return counts


class Vectors:
    """Turns term counts into unit vectors; the last dimension is that of all other words."""

    def __init__(self, terms: list[str], documents_with: list[int], documents: int):
        self.places = {term: i for i, term in enumerate(terms)}
        self.rarity = np.log((1 + documents) / (1 + np.array([*documents_with, documents], dtype=float))) + 1

    def of(self, counts: list[Counter]) -> np.ndarray:
        times = np.zeros((len(counts), len(self.rarity)))
        for row, own in zip(times, counts):
            for term in own.keys() & self.places.keys():
                row[self.places[term]] = own[term]
            row[-1] = own.total() - row.sum()
        weights = np.log1p(times, where=times > 0, out=np.zeros_like(times)) * self.rarity
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


class BlockIndex:
    """Entries in blocks, with each term's weights in the block and their maximum."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, keys: list):
        order = np.lexsort((np.arange(len(vectors)), vectors.max(axis=1, initial=0), vectors[:, :-1].argmax(axis=1)
                            if vectors.shape[1] > 1 else np.zeros(len(vectors))))
        rounded, entry = np.unique(np.round(vectors[order], 12), axis=0, return_inverse=True)
        first = np.full(len(rounded), len(order))
        np.minimum.at(first, entry, np.arange(len(order)))
        rank = np.empty(len(first), dtype=np.int64)
        rank[np.argsort(first)] = np.arange(len(first))
        self.entry = np.empty(len(order), dtype=np.int64)
        self.entry[order] = rank[entry]
        self.votes = np.bincount(self.entry, minlength=len(first)).astype(float)
        self.positive = np.bincount(self.entry, labels, minlength=len(first))
        self.keys = [keys[i] for i in order[np.sort(first)]]
        entries = vectors[order[np.sort(first)]]
        blocks = [entries[at:at + BLOCK] for at in range(0, len(entries), BLOCK)]
        self.ceiling = np.stack([block.max(axis=0) for block in blocks], axis=1)
        # By block: each term in it, with the entries that hold it and their weights.
        self.postings = [[(term, held, block[held, term]) for term in np.flatnonzero(block.any(axis=0))
                          for held in [np.flatnonzero(block[:, term])]] for block in blocks]
        self.share = float(labels.mean())
        self.curve = (0.0, 1.0)

    def _cosines(self, block: int, queries: np.ndarray) -> np.ndarray:
        size = min(BLOCK, len(self.votes) - block * BLOCK)
        found = np.zeros((len(queries), size))
        for term, held, weights in self.postings[block]:
            found[:, held] += queries[:, term, None] * weights
        return found

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosine and entry of the nearest entries that together have ``k`` votes; unused places hold -1."""
        bounds = queries @ self.ceiling + _ROUNDING
        blocks = np.argsort(-bounds, axis=1, kind="stable")
        cosines, entries = np.full((len(queries), k), -1.0), np.full((len(queries), k), -1)
        reach = np.full(len(queries), -1.0)
        rows = np.arange(len(queries))
        for step in range(blocks.shape[1]):
            rows = rows[bounds[rows, blocks[rows, step]] >= reach[rows]]
            if not len(rows):
                break
            for block in np.unique(blocks[rows, step]):
                own = rows[blocks[rows, step] == block]
                new = self._cosines(block, queries[own])
                both = np.concatenate([cosines[own], new], axis=1)
                names = np.concatenate([entries[own], np.broadcast_to(np.arange(new.shape[1]) + block * BLOCK, new.shape)], 1)
                order = np.lexsort((names, -both), axis=1)[:, :k]
                cosines[own], entries[own] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
                full = np.cumsum(np.where(entries[own] >= 0, self.votes[entries[own]], 0), axis=1) >= k
                reach[own] = np.where(full.any(axis=1), cosines[own, full.argmax(axis=1)], -1.0)
        return cosines, entries

    def shares(self, cosines: np.ndarray, entries: np.ndarray, k: int, own: np.ndarray | None = None,
               labels: np.ndarray | None = None) -> np.ndarray:
        """The weighted share of label 1 in the ``k`` nearest votes; entries that end beyond k count in part.

        ``own`` and ``labels`` name an entry of each query from which one vote is left out.
        """
        votes = np.where(entries >= 0, self.votes[entries], 0)
        positive = np.where(entries >= 0, self.positive[entries], 0)
        if own is not None:
            is_own = entries == own[:, None]
            votes, positive = votes - is_own, positive - is_own * labels[:, None]
        before = np.cumsum(votes, axis=1) - votes
        weight = np.clip(k - before, 0, votes) / (np.maximum(1 - cosines, 0) + _NEAR)
        total = weight.sum(axis=1)
        found = (weight * positive / np.maximum(votes, 1)).sum(axis=1)
        return np.where(total > 0, found / np.maximum(total, 1e-300), self.share)

    def calibrate(self, vectors: np.ndarray, labels: np.ndarray, k: int) -> None:
        parts = [self.shares(*self.nearest(vectors[at:at + QUERIES], k + 1), k, self.entry[at:at + QUERIES],
                             labels[at:at + QUERIES]) for at in range(0, len(vectors), QUERIES)]
        self.curve = fit_curve(np.concatenate(parts), labels)

    def probability(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * shares)))


def fit_curve(shares: np.ndarray, labels: np.ndarray, prior: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak prior, by Newton's method."""
    x = np.stack([np.ones(len(shares)), shares], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior * np.eye(2), x.T @ (labels - p) - prior * curve)
        curve = curve + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), float(curve[1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [term_counts(text.as_py()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([sorted(c) for c in counts], pa.list_(pa.string())),
             pa.array([[c[t] for t in sorted(c)] for c in counts], pa.list_(pa.int64()))], ["key", "label", "terms", "times"])


def telling_terms(examples: DataFrame, n: int, positive: int) -> list[str]:
    """Terms whose share of holders differs most between the two labels."""
    held = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("with_1"), F.count(F.lit(1)).alias("n"))
    share = F.col("n") / n
    error = F.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive)))
    gap = F.abs(F.col("with_1") / positive - (F.col("n") - F.col("with_1")) / (n - positive))
    return [r["term"] for r in held.filter((F.col("n") < n) & (gap >= LEAST_CONTRAST * error))
            .orderBy(F.desc(gap / error), "term").limit(MOST_TERMS).collect()]


def _documents_with(bodies: DataFrame, terms: list[str]) -> tuple[list[int], int]:
    """In how many documents each term stands, and how many there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, held = set(terms), Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(term_counts(text.as_py()).keys() & wanted)
            held[""] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                         ["term", "n"])

    rows = bodies.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in rows}
    return [found.get(term, 0) for term in terms], found.get("", 0)


def learn_index(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, fit_rows: int,
                k: int) -> tuple[Vectors, BlockIndex] | None:
    """How texts become vectors, and the index of the examples; None without examples."""
    known = (labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("known"))
             .agg(F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("known"), "known").limit(fit_rows))
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    examples = stored(rows.join(F.broadcast(known), F.col("key") == F.col("known")).select("key", "label", "body")
                      .mapInArrow(_count_terms, f"key {kind}, label double, terms array<string>, times array<long>")
                      .groupBy("key", "label").agg(F.min(F.struct("terms", "times")).alias("held"))
                      .select("key", "label", "held.terms", "held.times"), "examples")
    n, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not n:
        return None
    terms = telling_terms(examples, n, int(positive)) if 0 < positive < n else []
    space = Vectors(terms, *_documents_with(rows.select("body"), terms))
    wanted = F.array(*[F.lit(term) for term in terms]).cast("array<string>")
    few = examples.select("key", "label", F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
                          F.filter(F.arrays_zip("terms", "times"), lambda held: F.array_contains(wanted, held["terms"]))
                          .alias("held")).orderBy(F.xxhash64("key"), "key").collect()
    counts = []
    for row in few:
        own = Counter({held["terms"]: held["times"] for held in row["held"]})
        own[""] = row["total"] - own.total()  # all words without a dimension of their own
        counts.append(own)
    vectors, marks = space.of(counts), np.array([row["label"] for row in few])
    index = BlockIndex(vectors, marks, [row["key"] for row in few])
    index.calibrate(vectors, marks, k)
    return space, index


def score_by_neighbours(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                        fit_rows: int = FIT_ROWS, k: int = NEAREST) -> DataFrame:
    """key, score (the probability of label 1) and evidence of every document.

    ``labels`` holds the rows that may be learnt from. Evidence lists the nearest examples, each with its
    cosine and the share of label 1 among the examples with the same vector.
    """
    with temporary_tables(docs.sparkSession):
        learnt = docs.sparkSession.sparkContext.broadcast(learn_index(docs, labels, key, text, label, fit_rows, k))
    kind = docs.schema[key].dataType.simpleString()

    def judge(texts: list[str | None]) -> tuple[list[float], list[list[dict]]]:
        if learnt.value is None:
            return [0.5] * len(texts), [[] for _ in texts]
        space, index = learnt.value
        queries = space.of([term_counts(text) for text in texts])
        blank = ~queries.any(axis=1)
        cosines, entries = index.nearest(queries, k)
        shares = np.where(blank, index.share, index.shares(cosines, entries, k))
        seen = [[] if empty else [{"example": index.keys[e], "cosine": c, "share": index.positive[e] / index.votes[e]}
                                  for c, e in zip(near[:EVIDENCE].tolist(), own[:EVIDENCE].tolist()) if e >= 0]
                for near, own, empty in zip(cosines, entries, blank)]
        return index.probability(shares).tolist(), seen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, QUERIES):
                batch = whole.slice(at, QUERIES)
                scores, seen = judge(batch.column(1).to_pylist())
                example = pa.struct([("example", batch.schema.field(0).type), ("cosine", pa.float64()), ("share", pa.float64())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(scores, pa.float64()), pa.array(seen, pa.list_(example))],
                    ["key", "score", "evidence"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
            .mapInArrow(score, f"key {kind}, score double, "
                               f"evidence array<struct<example: {kind}, cosine: double, share: double>>")
            .withColumnRenamed("key", key))
