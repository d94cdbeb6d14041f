"""Nearest examples against comparing with all of them, and accuracy on documents that were held out."""

import random

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm.labelled_neighbours import BlockIndex, score_by_neighbours


def test_search_equals_comparing_with_all():
    draw = np.random.default_rng(4)
    vectors = draw.integers(0, 3, (900, 12)) * (draw.random((900, 12)) < 0.3) + np.eye(12)[11]
    vectors[:200] = vectors[200:400]  # equal examples
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = (draw.random(900) < 0.4).astype(float)
    index = BlockIndex(vectors, labels, list(range(900)))
    assert index.votes.sum() == 900 and index.positive.sum() == labels.sum()
    cosines, entries = index.nearest(vectors[::9], 15)
    for query, near, own in zip(vectors[::9], cosines, entries):
        scores = np.sort(vectors @ query)[::-1]
        reached = np.repeat(near, np.where(own >= 0, index.votes[own], 0).astype(int))[:15]
        assert np.allclose(reached, scores[:15])


def test_held_out_documents(spark):
    """The insults and all texts are made up for this test."""
    draw = random.Random(9)
    calm = ["river", "garden", "letter", "window", "bridge", "market", "winter", "paper"]
    rows, marks = [], []
    for i in range(900):
        words = draw.choices(calm, k=draw.randint(20, 60))
        if i % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["grobblehead", "snotfink"]) + draw.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), "x"))
        marks.append((i, int(i % 5 == 0), "x"))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "12 34", "x"), (None, "river", "x"), (0, rows[0][1], "x")]
    marks += [(1, None, "x"), (None, 1, "x"), (5000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int, text string")
    found = score_by_neighbours(docs, labels.filter("doc_id % 3 != 1 or doc_id is null"), "toxic").collect()
    assert len(found) == len(rows)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert all((scores[i] > 0.7) == (i % 5 == 0) for i in range(900))
    assert all(0 <= scores[i] < 0.5 for i in (2000, 2001, 2002, None))
    evidence = {r["doc_id"]: r["evidence"] for r in found}
    assert evidence[10][0]["share"] == 1 and evidence[10][0]["example"] % 5 == 0 and evidence[2000] == []


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in score_by_neighbours(docs, none, "toxic").collect()] == [0.5, 0.5]
    assert score_by_neighbours(docs.filter("false"), none, "toxic").count() == 0
    one_kind = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert all(r["score"] > 0.5 for r in score_by_neighbours(docs, one_kind, "toxic").collect())
