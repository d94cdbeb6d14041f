"""Stages on tables that hold the same row several times. All texts are made up."""

import random

import corpus_pipeline
from ticketlens.llm.source_mix import mix_sources, words_taken

SCHEMA = "doc_id long, text string, source string"


def _texts(n):
    draw = random.Random(9)
    return [" ".join(f"w{draw.randrange(5000)}" for _ in range(100)) for _ in range(n)]


def test_near_duplicates_keep_one_of_repeated_rows(spark):
    a, b, c = _texts(3)
    rows = [(1, a, "x")] * 3 + [(2, b, "x"), (3, a, "x"), (2, c, "x"), (4, None, "x"), (4, None, "x")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, a, "x"), (2, b, "x"), (2, c, "x"), (4, None, "x")], key=str)


def test_mix_counts_repeated_rows_once_each(spark):
    texts = _texts(40)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")] * 9
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = words_taken(mix_sources(docs)).toPandas()
    assert len(taken) == 49 and taken["taken"].sum() == 4900 and (taken["taken"] == 100).all()
    mixed = corpus_pipeline.balance_sources(spark, docs, "").collect()
    assert sorted(map(tuple, mixed)) == sorted(rows)
