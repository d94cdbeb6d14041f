"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Statistics are counts and shares of characters, words and repetition. The
trees are grown on histograms: each statistic is cut into at most 64 bins, and
each split is the one with the largest gain over all bins. Trees are then
flattened into arrays, so that numpy walks all documents of a batch down all
trees at once.

The model is fitted on at most ``FIT_ROWS`` labelled documents, those with the
smallest hashes of their key; every document is scored. Null and empty texts
have all statistics zero and get a score like any other. Repeated rows get
equal scores. Rows without a label, or with a null one, are not used to fit.
An empty table gives an empty result; without any label of both kinds every
score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_words import word_blocks

FIT_ROWS = 20_000
BINS = 64
TREES = 60
DEPTH = 4
LEARNING_RATE = 0.2
LEAST_WEIGHT = 2.0
SHRINK = 1.0

_UPPER, _DIGIT, _SYMBOL, _PUNCTUATION, _LINE = (np.zeros(256, dtype=bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SYMBOL[[ord(c) for c in "#*$%&|<>@^~_=+\\{}[]"]] = True
_PUNCTUATION[[ord(c) for c in "!?.,;:'\"-()"]] = True
_LINE[10] = True
STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "punctuation", "shouts", "lines",
              "repeated_next", "distinct_words", "bare_words", "longest_word")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    out = []
    for w in word_blocks(texts):
        n = len(w.offsets) - 1
        words = np.bincount(w.doc, minlength=n).astype(float)
        per_word = 1 / np.maximum(words, 1)
        lengths = (w.end - w.start).astype(float)
        letters = np.bincount(w.doc, lengths, minlength=n)
        per_letter = 1 / np.maximum(letters, 1)
        same = (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])
        order = np.lexsort((w.hash, w.doc))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (w.hash[order][1:] != w.hash[order][:-1]) | (w.doc[order][1:] != w.doc[order][:-1])
        distinct = np.bincount(w.doc[order][new], minlength=n)
        bare = np.bincount(w.doc[_SYMBOL[w.data[w.start]] if len(w.start) else []], minlength=n)
        longest = np.zeros(n)
        np.maximum.at(longest, w.doc, lengths)
        out.append(np.stack([
            np.log1p(words), letters * per_word, _per_text(_UPPER[w.data], w.offsets) * per_letter,
            _per_text(_DIGIT[w.data], w.offsets) * per_letter, _per_text(_SYMBOL[w.data], w.offsets) * per_letter,
            _per_text(_PUNCTUATION[w.data], w.offsets) * per_letter,
            _per_text(w.data == ord("!"), w.offsets) * per_word, _per_text(_LINE[w.data], w.offsets) * per_word,
            np.bincount(w.doc[1:][same], minlength=n) * per_word, distinct * per_word ** 0.8, bare * per_word,
            longest], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


class Trees(NamedTuple):
    """Complete binary trees in arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Logistic boosting; labels are 0 or 1."""
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    d = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(d)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    margin = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), int)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            at = node - first
            best = np.full(width, 1e-9)
            split_bin = np.full(width, BINS)
            for j in range(d):
                cell = at * BINS + binned[:, j]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + SHRINK) + (g_all - g) ** 2 / (h_all - h + SHRINK) - g_all ** 2 / (h_all + SHRINK))
                gain[(h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT)] = 0
                where = gain[:, :len(cuts[j])].argmax(1) if len(cuts[j]) else np.zeros(width, int)
                value = gain[np.arange(width), where]
                better = value > best
                best[better], split_bin[better] = value[better], where[better]
                feature[first:first + width][better] = j
                if len(cuts[j]):
                    threshold[first:first + width][better] = cuts[j][where[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > split_bin[at])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = LEARNING_RATE * g / (h + SHRINK)
        margin += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(leaves))


def tree_scores(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    margin = np.full(len(x), model.base)
    rows = np.arange(len(x))
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = np.zeros(len(x), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        margin += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", fit_rows: int = FIT_ROWS) -> DataFrame:
    """key and score, from 0 to 1, of every document; ``labels`` holds the rows that may be learnt from."""
    known = (labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("known_key"))
             .agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("known_key"), "known_key").limit(fit_rows))
    names = [f"f{i}" for i in range(len(STATISTICS))]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in rows.T]], ["label", *names])

    examples = (docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
                .join(F.broadcast(known), F.col("key") == F.col("known_key")).select("label", "body")
                .mapInArrow(measured, "label double, " + ", ".join(f"{n} double" for n in names))
                .limit(2 * fit_rows).toPandas().to_numpy(float))
    # Sorted, so that the sums, and with them the trees, do not depend on the order of arrival.
    examples = examples[np.lexsort(examples.T)] if len(examples) else examples
    model = docs.sparkSession.sparkContext.broadcast(fit_trees(examples[:, 1:], examples[:, 0]))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = tree_scores(model.value, statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["key", "score"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("body")).mapInArrow(score, f"key {kind}, score double")
            .withColumnRenamed("key", key))
