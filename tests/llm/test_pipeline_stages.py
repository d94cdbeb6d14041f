"""Stages of the corpus pipeline on small made-up documents with extra columns whose names could clash."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    texts = [text(draw.randint(60, 200)) for _ in range(60)]
    texts += [texts[3], texts[4] + " end", None, "", "too short", "same words " * 60]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i, "x", None) for i, t in enumerate(texts)]
    rows += [rows[10], rows[10]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "copies long, row string, `id.n` string")


def test_stages_keep_what_they_should(spark, docs, monkeypatch):
    good = pipeline.keep_good(spark, docs, "")
    kept = {r["doc_id"] for r in good.collect()}
    assert good.columns == docs.columns and kept == set(range(62))
    for listed in (1 << 21, 0):  # with and without a broadcast
        monkeypatch.setattr(pipeline, "LISTED", listed)
        single = pipeline.keep_one_of_each(spark, good, "")
        assert single.columns == docs.columns and sorted(r["doc_id"] for r in single.collect()) == list(range(60))
    mixed = pipeline.balance_sources(spark, single, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()} and len(rows) >= 30
    packed = pipeline.pack_sequences(spark, pipeline.cut_repeats(spark, docs.select(*docs.columns[:5]), ""), "")
    assert {"doc_id", "start", "length", "ids_crc32"} <= set(packed.columns) and packed.count() >= 60


def test_no_documents(spark, docs):
    empty = docs.filter("false")
    for _, stage in pipeline.STAGES[:2] + pipeline.STAGES[3:]:
        assert stage(spark, empty, "").count() == 0
