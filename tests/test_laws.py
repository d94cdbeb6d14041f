"""Laws the jobs must keep on the given tables, including the copy with nulls and repeated keys."""

import pytest
from pyspark.sql import functions as F

from ticketlens.plans import feature_jobs, line_jobs, segment_jobs, wait_jobs
from ticketlens.plans.prepare import prepare


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_every_line_is_clean_or_quarantined_once(spark, odd):
    clean, quarantine = line_jobs.write_checked_lines(spark, odd)
    ids = prepare(spark, odd).lines.select("line_id").distinct().count()
    assert clean.count() + quarantine.count() == ids
    assert clean.select("line_id").intersect(quarantine.select("line_id")).count() == 0
    assert clean.select("line_id").distinct().count() == clean.count()


def test_pivot_keeps_every_unit(spark, odd):
    p = prepare(spark, odd)
    pivot = feature_jobs.pivot_items(spark, odd)
    total = pivot.select(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, v: a + v).alias("t")) \
        .agg(F.sum("t")).collect()[0][0]
    assert total == p.clean.agg(F.sum("item_count")).collect()[0][0]
    assert feature_jobs.attach_ticket_header(spark, odd).count() == feature_jobs.ticket_headers(spark, odd).count()


def test_decoding_store_flags_gives_back_the_location(spark, odd):
    decoded = feature_jobs.one_hot_decode_store(spark, odd)
    assert decoded.where(~F.col("store").eqNullSafe(F.col("location"))).count() == 0


def test_profile_and_share_laws(spark, small):
    prof = segment_jobs.kmeans_profile(spark, small).collect()
    features = prepare(spark, small).features
    assert sum(r["tickets"] for r in prof) == features.count()
    per_store = [sum(col) for col in zip(*[r["store_tickets"] for r in prof])]
    counts = {r["location"]: r["count"] for r in features.groupBy("location").count().collect()}
    assert per_store == [counts[s] for s in prepare(spark, small).space.stores]
    shares = segment_jobs.segment_share_by_store(spark, small).groupBy("location").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) for r in shares.collect())


def test_split_covers_every_row_once(spark, small):
    split = segment_jobs.train_test_split(spark, small)
    assert split.count() == prepare(spark, small).features.count()
    per_ticket = split.groupBy("ticket_id").agg(F.countDistinct("split").alias("sides"))
    assert per_ticket.where(F.col("sides") > 1).count() == 0


def test_wait_trace_has_one_row_per_iteration(spark, odd):
    trace = wait_jobs.em_parameter_trace(spark, odd).orderBy("iteration").collect()
    fit = wait_jobs.em_fit(spark, odd).collect()[0]
    assert [r["iteration"] for r in trace] == list(range(fit["iterations"] + 1))
    assert trace[-1]["u0"] == pytest.approx(fit["u0"], rel=1e-12)
    gammas = wait_jobs.em_responsibility_trace(spark, odd)
    assert gammas.count() == fit["n"] * fit["iterations"]
    assert gammas.where((F.col("gamma") < 0) | (F.col("gamma") > 1) | F.isnan("gamma")).count() == 0


def test_segment_wait_profile_counts_every_matched_row(spark, small):
    prof = segment_jobs.segment_wait_profile(spark, small).collect()
    labelled = segment_jobs.kmeans_given_start_labels(spark, small)
    waits = wait_jobs.wait_sample(spark, small).select("ticket_id")
    assert sum(r["rows"] for r in prof) == labelled.join(waits, "ticket_id").count()
    assert all(r["p25"] <= r["p50"] <= r["p75"] for r in prof)
