"""Scores of documents under a masked language model trained on the same corpus.

A small network sees two words on either side of a position and predicts the
word in between. A document's score is the sum of the log-probabilities of all
its words, each predicted from both sides.

Words are codes of two digits: the most frequent ones have a code of their own,
the others share codes by hash. The network gives a distribution for the first
digit and, given that, for the second, so every word costs two small softmaxes.
Where words share a code, its probability is divided among them by how often each
stands in the whole corpus, so every word has a probability of its own. These
shares are joined to the documents by word. No word that shares a code is more
frequent than those with their own, so none can fill a task of the join.

Training runs in rounds. In each, every task starts from the same weights,
trains on its own documents and returns its weights; these are averaged by the
number of positions seen. The rounds take turns at the positions of each
document, so every word of the corpus is a target once.

Null and empty texts have no words and score 0. Repeated rows are scored each on
its own. An empty table gives an empty result. Other columns of the input are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_words import Words, word_blocks
from ticketlens.llm.storage import stored

DIGIT = 64
OWN_CODES = DIGIT * DIGIT // 2
EDGE = DIGIT * DIGIT  # what stands beyond either end of a text
REACH = (-2, -1, 1, 2)
WIDTH, HIDDEN = 12, 32
ROUNDS = 2
BATCH = 4096
STEP_BATCH = 512
RATE = 0.05
SHAPES = ((EDGE + 1, WIDTH), (WIDTH * len(REACH) + 1, HIDDEN), (HIDDEN + 1, 2 * DIGIT), (DIGIT, DIGIT))
_PIECES = 16


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(w.hash, return_counts=True) for w in word_blocks(batch.column(0))]
        if found:
            names, inverse = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([f[1] for f in found]), len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["word", "n"])


def word_counts(bodies: DataFrame) -> DataFrame:
    """word, by hash, and n, how often it stands in all texts."""
    return stored(bodies.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                  "words")


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, the most frequent first."""
    rows = counts.orderBy(F.desc("n"), "word").limit(OWN_CODES).collect()
    return np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)


def log_shares(counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """word and log_share, the log of its part in all words of its code, for words without a code of their own."""
    own = counts.sparkSession.createDataFrame([(w,) for w in frequent.view(np.int64).tolist()], "word long")
    # The number of shared codes is a power of two, so a signed hash leaves the same remainder as an unsigned one.
    others = (counts.join(F.broadcast(own), "word", "left_anti")
              .withColumn("code", F.pmod("word", F.lit(EDGE - OWN_CODES))))
    totals = others.groupBy("code").agg(F.sum("n").alias("total"))
    return others.join(F.broadcast(totals), "code").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"))


class Coder:
    def __init__(self, frequent: np.ndarray):
        self.rank = np.argsort(frequent)
        self.known = frequent[self.rank]

    def codes(self, words: Words) -> np.ndarray:
        code = OWN_CODES + (words.hash % np.uint64(EDGE - OWN_CODES)).astype(np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
            code = np.where(self.known[at] == words.hash, self.rank[at], code)
        return code


def contexts(codes: np.ndarray, doc: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.full((len(places), len(REACH)), EDGE)
    for i, step in enumerate(REACH):
        at = np.clip(places + step, 0, len(codes) - 1)
        inside = (places + step == at) & (doc[at] == doc[places])
        out[inside, i] = codes[at[inside]]
    return out


def first_weights(seed: int = 5) -> list[np.ndarray]:
    draw = np.random.default_rng(seed)
    embedding, hidden, out = (draw.normal(0, 1 / np.sqrt(n), (m, n)).astype(np.float32) for m, n in SHAPES[:3])
    return [embedding, hidden * 0.5, out * 0.1, np.zeros(SHAPES[3], dtype=np.float32)]


def _forward(weights: list[np.ndarray], around: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Inputs, hidden values and, by digit, value and position, the outputs less their highest."""
    embedding, hidden, out, given = weights
    x = embedding[around].reshape(len(around), -1)
    h = np.tanh(x @ hidden[:-1] + hidden[-1])
    z = (out[:-1].T @ h.T + out[-1][:, None]).reshape(2, DIGIT, -1)
    z[1] += given.T[:, first]
    z -= z.max(1, keepdims=True)
    return x, h, z


def log_probabilities(weights: list[np.ndarray], around: np.ndarray, codes: np.ndarray) -> np.ndarray:
    first, second = np.divmod(codes, DIGIT)
    _, _, z = _forward(weights, around, first)
    rows = np.arange(len(codes))
    own = z[0, first, rows] + z[1, second, rows]
    return own - np.log(np.exp(z, out=z).sum(1)).sum(0)


def train_step(weights: list[np.ndarray], squares: list[np.ndarray], around: np.ndarray, codes: np.ndarray) -> None:
    """One step of gradient ascent on the log-probabilities, with step sizes by past gradients."""
    first, second = np.divmod(codes, DIGIT)
    x, h, up = _forward(weights, around, first)
    rows, n = np.arange(len(codes)), np.float32(len(codes))
    np.exp(up, out=up)
    up /= -n * up.sum(1, keepdims=True)
    up[0, first, rows] += 1 / n
    up[1, second, rows] += 1 / n
    chosen = np.zeros((DIGIT, len(codes)), dtype=np.float32)
    chosen[first, rows] = 1
    given = chosen @ up[1].T
    up = up.reshape(2 * DIGIT, -1)
    back = (weights[2][:-1] @ up).T * (1 - h * h)
    places = around.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    embedding = np.bincount(places.ravel(), (back @ weights[1][:-1].T).ravel(), weights[0].size)
    steps = (embedding.astype(np.float32).reshape(weights[0].shape), np.vstack([x.T @ back, back.sum(0)]),
             np.vstack([(up @ h).T, up.sum(1)]), given)
    for weight, square, step in zip(weights, squares, steps):
        square += step * step
        weight += RATE * step / (np.sqrt(square) + np.float32(1e-6))


def _trainer(coder, weights, turn: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [w.copy() for w in weights.value]
        squares = [np.zeros_like(w) for w in own]
        seen, waiting = 0, []

        def learn(least: int) -> None:
            nonlocal waiting, seen
            if sum(len(c) for _, c in waiting) < max(least, 1):
                return
            around, codes = (np.concatenate(part) for part in zip(*waiting))
            stop = len(codes) if least == 1 else len(codes) - len(codes) % STEP_BATCH
            for at in range(0, stop, STEP_BATCH):
                train_step(own, squares, around[at:at + STEP_BATCH], codes[at:at + STEP_BATCH])
            seen, waiting = seen + stop, [(around[stop:], codes[stop:])]

        for batch in batches:
            for words in word_blocks(batch.column(0)):
                codes = coder.value.codes(words)
                in_text = np.arange(len(codes)) - np.searchsorted(words.doc, words.doc)
                places = np.flatnonzero(in_text % ROUNDS == turn)
                if len(places):
                    waiting.append((contexts(codes, words.doc, places), codes[places]))
                learn(BATCH)
        learn(1)
        if seen:
            flat = np.concatenate([w.ravel() for w in own]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_PIECES, dtype=np.int32)), pa.array([seen] * _PIECES, pa.int64()),
                 pa.array([p.tobytes() for p in np.array_split(flat, _PIECES)])], ["piece", "n", "weights"])

    return train


def _add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list] = {}
    for batch in batches:
        for piece, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
            total = totals.setdefault(piece, [0, 0.0])
            total[0], total[1] = total[0] + n, total[1] + np.frombuffer(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([t[0] for t in totals.values()], pa.int64()),
         pa.array([t[1].tobytes() for t in totals.values()], pa.binary())], ["piece", "n", "weights"])


def train_model(bodies: DataFrame, coder) -> list[np.ndarray]:
    """Weights after all rounds; only sums of weights, of fixed size, reach the Spark driver."""
    context = bodies.sparkSession.sparkContext
    weights, kind = first_weights(), "piece int, n long, weights binary"
    for turn in range(ROUNDS):
        sums = (bodies.mapInArrow(_trainer(coder, context.broadcast(weights), turn), kind).repartition("piece")
                .mapInArrow(_add_weights, kind).orderBy("piece").collect())
        if sums:
            flat = np.concatenate([np.frombuffer(r["weights"]) / r["n"] for r in sums]).astype(np.float32)
            bounds = np.cumsum([a * b for a, b in SHAPES])[:-1]
            weights = [part.reshape(shape) for part, shape in zip(np.split(flat, bounds), SHAPES)]
    return weights


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, log_probability (summed) and per_word, its mean, of every document."""
    context = docs.sparkSession.sparkContext
    bodies = docs.select(F.col(text).alias("body"))
    counts = word_counts(bodies)
    frequent = frequent_words(counts)
    coder = context.broadcast(Coder(frequent))
    weights = context.broadcast(train_model(bodies, coder))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            shared, ends = [np.zeros(0, dtype=np.int64)], np.zeros(batch.num_rows + 1, dtype=np.int64)
            for words in word_blocks(batch.column(1)):
                codes = coder.value.codes(words)
                for at in range(0, len(codes), BATCH):
                    places = np.arange(at, min(at + BATCH, len(codes)))
                    found = log_probabilities(weights.value, contexts(codes, words.doc, places), codes[places])
                    sums += np.bincount(words.first + words.doc[places], found, batch.num_rows)
                sizes += np.bincount(words.first + words.doc, minlength=batch.num_rows)
                others = codes >= OWN_CODES
                shared.append(words.hash[others].view(np.int64))
                ends[1:] += np.bincount(words.first + words.doc[others], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column(0), pa.array(sizes), pa.array(sums),
                 pa.LargeListArray.from_arrays(np.cumsum(ends), np.concatenate(shared)).cast(pa.list_(pa.int64()))],
                ["row", "key", "n_words", "of_codes", "shared"])
            row += batch.num_rows

    scored = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("body")).mapInArrow(
        score, f"row long, key {kind}, n_words long, of_codes double, shared array<long>"), "code-scores")
    within = (scored.select("row", F.explode("shared").alias("word")).join(log_shares(counts, frequent), "word")
              .groupBy(F.col("row").alias("of_row")).agg(F.sum("log_share").alias("of_words")))
    total = F.col("of_codes") + F.coalesce("of_words", F.lit(0.0))
    return (scored.join(within, F.col("row") == F.col("of_row"), "left")
            .select(F.col("key").alias(key), "n_words", total.alias("log_probability"),
                    (total / F.greatest("n_words", F.lit(1))).alias("per_word")))
