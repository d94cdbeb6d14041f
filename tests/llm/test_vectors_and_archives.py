"""Vector search against brute force, and archives read back after writing."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm import vector_search
from ticketlens.llm.storage import shared_folder
from ticketlens.llm.web_archive import read_archives, write_archives


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(2)
    points = np.round(draw.normal(0, 1, (1000, 6)), 1)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, "x"), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (2040, [float("nan")] * 6, "x"),
           (2060, [], "x"), (2080, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard string")
    found = vector_search.top_k(frame, F.col("vec_id") % 20 == 0, k=7).toPandas()
    whole = np.floor(points * 64).astype(int)
    assert found["query_id"].nunique() == 50
    for query in range(0, 1000, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != query][:7]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == best and own["score"].tolist() == scores[best].tolist()
    assert vector_search.top_k(frame.filter("false"), F.lit(True)).count() == 0


def test_archives_read_back(spark):
    """Some of these invented pages quote whole archive records in their payload."""
    draw = random.Random(8)
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [f"{i} " + "x" * draw.randint(0, 3000) + "é\n" for i in range(300)]
    for i in range(0, 300, 7):
        bodies[i] += fake * draw.randint(1, 3) + "tail" * draw.randint(0, 2)
    bodies[20], bodies[21], bodies[22] = None, "", "WARC/1.1\r\n"
    bodies[50] = bodies[60] = bodies[70] = "copy " * 400
    rows = [(i, f"http://a/{i}\r\nX: 1" if i % 2 else None, b, "x") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, value string").repartition(3)
    path = shared_folder(spark, "test-archives")
    write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many splits for each archive
    try:
        found = {int(r["page"]): r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == list(range(300))
    for i, body in enumerate(bodies):
        record, payload = found[i], (body or "").encode()
        assert record["header_digest"] == hashlib.sha1(payload).hexdigest()
        if i in (50, 60):
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("revisit", "70", b"")
        else:
            assert (record["record_type"], bytes(record["payload"])) == ("response", payload)


def test_archives_of_no_pages(spark):
    path = shared_folder(spark, "no-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
