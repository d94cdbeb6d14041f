"""Streaming jobs on the given tables, each stopped and restarted once, recomputed with numpy."""

import numpy as np
from pyspark.sql import functions as F

from ticketlens.plans.prepare import prepare
from ticketlens.session import scratch_path
from ticketlens.streaming.jobs import run_feature_stream, run_wait_scoring, store_segment_counts


def arrivals(table, key):
    """The source folder after each half of the table has arrived; the second half brings some old rows again."""
    source = scratch_path(table.sparkSession, "feed")
    half = F.xxhash64(key) % 2 == 0
    for rows in (table.filter(half), table.filter(~half | (F.xxhash64(key) % 10 == 0))):
        rows.coalesce(1).write.mode("append").parquet(source)
        yield source


def test_waits_are_scored_once_each(spark, data_root):
    start = {"u0": 4.0, "u1": 11.0, "std0": 1.5, "std1": 3.0, "alpha": 0.3}
    waits = prepare(spark, f"{data_root}/sf0.001").waits
    out, checkpoint = scratch_path(spark, "scores"), scratch_path(spark, "checkpoint")
    for source in arrivals(waits, "ticket_id"):
        found = run_wait_scoring(spark, source, start, out, checkpoint)
    found = found.toPandas().set_index("ticket_id").sort_index()
    expected = waits.toPandas().dropna(subset=["wait_minutes"]).drop_duplicates("ticket_id").set_index("ticket_id").sort_index()
    x = expected["wait_minutes"].to_numpy(float)
    # Logarithms, since both densities of an extreme wait are too small for a float.
    first = np.log(0.7 / 1.5) - ((x - 4.0) / 1.5) ** 2 / 2
    second = np.log(0.3 / 3.0) - ((x - 11.0) / 3.0) ** 2 / 2
    assert found.index.tolist() == expected.index.tolist() and len(x)
    assert np.allclose(found["gamma"], np.exp(second - np.logaddexp(first, second)))
    assert (found["component"] == (found["gamma"] > 0.5)).all()


def test_store_counts_follow_the_streamed_features(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store, checkpoint = scratch_path(spark, "store"), scratch_path(spark, "checkpoint")
    for source in arrivals(prepare(spark, folder).lines, "line_id"):
        streamed = run_feature_stream(spark, source, folder, store, checkpoint)
    features = prepare(spark, folder).features.select("location", "features").toPandas()
    assert streamed.count() == len(features)
    x = np.stack(features["features"])
    centres = x[[0, len(x) // 2, len(x) - 1]] + np.array([[0.1], [0.2], [0.3]])
    nearest = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    found = {(r["location"], r["cluster"]): r["tickets"] for r in store_segment_counts(spark, store, centres).collect()}
    assert found == features.assign(cluster=nearest).groupby(["location", "cluster"]).size().to_dict()


def test_files_that_wait_are_taken_together(spark, data_root):
    """Each ticket is rewritten once per run, however many files its lines came in."""
    folder = f"{data_root}/sf0.001"
    p, source = prepare(spark, folder), scratch_path(spark, "feed")
    p.lines.repartition(5).write.parquet(source)
    store = scratch_path(spark, "store")
    run_feature_stream(spark, source, folder, store, scratch_path(spark, "checkpoint"))
    changes = spark.read.parquet(f"{store}/changes")
    assert [r[0] for r in changes.select("version").distinct().collect()] == [0]
    written = spark.read.parquet(f"{store}/lines/{changes.first()['part']}")
    assert written.select(F.input_file_name()).distinct().count() == changes.count()


def test_waiting_service_records_are_scored_in_one_batch(spark, data_root):
    source, checkpoint = scratch_path(spark, "feed"), scratch_path(spark, "checkpoint")
    prepare(spark, f"{data_root}/sf0.001").waits.repartition(5).write.parquet(source)
    start = {"u0": 4.0, "u1": 11.0, "std0": 1.5, "std1": 3.0, "alpha": 0.3}
    run_wait_scoring(spark, source, start, scratch_path(spark, "scores"), checkpoint)
    assert spark.read.text(f"{checkpoint}/commits").select(F.input_file_name()).distinct().count() == 1
