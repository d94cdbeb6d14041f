"""Edge cases of the ticket jobs, each on a few made-up rows."""

import pytest
from helpers import line_rows, lines_frame, menu_frame, sites_frame

from ticketlens.functions.text import with_normalised_name
from ticketlens.operators import cleaning, em
from ticketlens.operators.kmeans import first_distinct_rows
from ticketlens.plans.feature_store import read_features
from ticketlens.plans.line_jobs import item_vocabulary
from ticketlens.session import scratch_path
from ticketlens.streaming.features import start_feature_stream

START = {"u0": 15.0, "u1": 1.0, "std0": 1.0, "std1": 1.0, "alpha": 0.25}


def test_component_that_takes_all_the_weight(spark):
    waits = spark.createDataFrame([("a", 1.5), ("a", 2.0), ("a", 2.5), ("a", 3.0)], "store string, wait double")
    with pytest.raises(em.EMError, match="zero total weight"):
        em.fit_em(waits, "wait", START)
    fit, = em.fit_em_grouped(waits, "wait", "store", START)
    assert fit["params"] is None and fit["log_likelihood"] is None and not fit["converged"]


def test_line_terminators_are_outer_white_space(spark):
    names = spark.createDataFrame([("Fries\u2028",), ("fries\u0085",), (" FRIES\n",), ("fries\x1c",)], "name string")
    assert {r["out"] for r in with_normalised_name(names, "name", "out").collect()} == {"fries"}


def test_delay_does_not_depend_on_the_time_zone(spark):
    lines = spark.createDataFrame([(1, "1", "2024-03-10 02:30:00", "2024-03-10 03:45:00")],
                                  "line_id long, location string, a string, b string").selectExpr(
        "line_id", "location", "cast(a as timestamp_ntz) order_timestamp", "cast(b as timestamp_ntz) ingested_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["max_delay_seconds"] for r in cleaning.late_lines(lines).collect()] == [75 * 60]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_start_rows_among_equal_ones(spark):
    rows = [(i, [0.0]) for i in range(500)] + [(500, [2.0]), (501, [1.0])]
    base = spark.createDataFrame(rows, "id long, features array<double>")
    assert first_distinct_rows(base, ["id"], 3).tolist() == [[0.0], [2.0], [1.0]]
    with pytest.raises(ValueError, match="only 3 distinct"):
        first_distinct_rows(base, ["id"], 4)


def test_item_vocabulary_needs_only_the_menu(spark):
    folder = scratch_path(spark, "menu-only")
    menu_frame(spark).write.parquet(f"{folder}/menu_items.parquet")
    assert [r["item_name"] for r in item_vocabulary(spark, folder).orderBy("position").collect()] == [
        "burger", "fries", "salad", "shake"]


def test_batch_of_redelivered_lines_only(spark):
    source, state, checkpoint = (scratch_path(spark, n) for n in ("feed", "state", "checkpoint"))
    lines = lines_frame(spark, line_rows([(1, "burger", 2, "1", "2024-01-01 12:05:00")]))
    for _ in range(2):
        lines.write.mode("append").parquet(source)
        start_feature_stream(spark, source, menu_frame(spark), sites_frame(spark), state, checkpoint).awaitTermination()
    assert read_features(spark, state).count() == 1
