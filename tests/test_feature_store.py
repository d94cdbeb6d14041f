"""The feature store: merges equal a rebuild and touch only the buckets of changed tickets."""

import random

import pytest
from helpers import line_rows, lines_frame, menu_frame, sites_frame
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import check_lines
from ticketlens.operators.features import ticket_features
from ticketlens.operators.vocabulary import FeatureSpace
from ticketlens.plans.feature_store import TICKETS, build_store, merge_lines, read_features
from ticketlens.session import scratch_path

ITEMS = ("burger", "fries", "salad", "shake")


def made_up_lines(n=400, seed=5):
    """Lines of 60 made-up tickets: some with two headers, unknown items, bad counts or no time."""
    draw = random.Random(seed)
    return line_rows([(draw.randrange(60), draw.choice([*ITEMS, "unknown", None]), draw.choice([None, 0, 1, 2, 3]),
                       draw.choice(["1", "2", "3", "9"]), draw.choice(["2024-01-01 12:05:00", "2024-01-01 18:00:00", None]))
                      for _ in range(n)])


def rebuilt(spark, rows):
    clean = check_lines(lines_frame(spark, rows), menu_frame(spark), sites_frame(spark)).clean
    stores = sorted(r[0] for r in clean.select("location").distinct().collect())
    return sorted(map(repr, ticket_features(clean, FeatureSpace(ITEMS, tuple(stores))).collect()))


def found(spark, store, version=None):
    return sorted(map(repr, read_features(spark, store, version).collect()))


def test_merges_equal_a_rebuild_and_keep_earlier_versions(spark):
    rows, tables = made_up_lines(), (menu_frame(spark), sites_frame(spark))
    first = [r for r in rows[:150] if r[4] != "3"]  # store 3 comes with the second part
    store = build_store(spark, lines_frame(spark, first), *tables, scratch_path(spark, "store"), buckets=5)
    merge_lines(spark, store, lines_frame(spark, rows[100:300] + first[:20] + rows[290:300]), *tables)
    merge_lines(spark, store, lines_frame(spark, rows), *tables)
    assert found(spark, store) == rebuilt(spark, rows)
    assert found(spark, store, version=0) == rebuilt(spark, first)
    changes = spark.read.parquet(f"{store}/changes").count()
    merge_lines(spark, store, lines_frame(spark, rows), *tables)
    assert spark.read.parquet(f"{store}/changes").count() == changes


def test_late_line_rewrites_one_bucket(spark):
    rows, tables = made_up_lines(), (menu_frame(spark), sites_frame(spark))
    store = build_store(spark, lines_frame(spark, rows), *tables, scratch_path(spark, "store"), buckets=16)
    late = line_rows([(7, "salad", 5, "1", "2024-01-01 12:05:00")], start_id=9000)
    merge_lines(spark, store, lines_frame(spark, late), *tables)
    part, bucket = spark.read.parquet(f"{store}/changes").filter("version = 1").select("part", "bucket").first()
    written = spark.read.schema(TICKETS).parquet(f"{store}/tickets/{part}/bucket={bucket}")
    assert 0 < written.select("ticket_id").distinct().count() < 20
    assert written.filter("ticket_id = 7").count() > 0
    assert spark.read.parquet(f"{store}/tickets/{part}").select("bucket").distinct().count() == 1
    assert found(spark, store) == rebuilt(spark, rows + late)


def test_named_batch_is_merged_once(spark):
    tables = (menu_frame(spark), sites_frame(spark))
    rows = made_up_lines(80)
    store = build_store(spark, lines_frame(spark, rows[:40]), *tables, scratch_path(spark, "store"), buckets=3)
    for _ in range(2):
        merge_lines(spark, store, lines_frame(spark, rows[40:]), *tables, batch="feed#0", all_new=True)
    assert found(spark, store) == rebuilt(spark, rows)


def test_merge_that_stops_halfway_changes_nothing(spark):
    tables = (menu_frame(spark), sites_frame(spark))
    rows = made_up_lines(80)
    store = build_store(spark, lines_frame(spark, rows[:40]), *tables, scratch_path(spark, "store"), buckets=3)
    broken = lines_frame(spark, rows[40:]).withColumn(
        "item_count", F.when(F.col("line_id") == rows[-1][0], F.raise_error(F.lit("lost"))).otherwise(F.col("item_count")))
    with pytest.raises(Exception, match="lost"):
        merge_lines(spark, store, broken, *tables)
    assert found(spark, store) == rebuilt(spark, rows[:40])
    merge_lines(spark, store, lines_frame(spark, rows[40:]), *tables)
    assert found(spark, store) == rebuilt(spark, rows)


def test_empty_store_and_other_menu(spark):
    menu, sites = menu_frame(spark), sites_frame(spark)
    store = build_store(spark, lines_frame(spark, []), menu, sites, scratch_path(spark, "store"))
    assert found(spark, store) == []
    with pytest.raises(ValueError, match="menu"):
        merge_lines(spark, store, lines_frame(spark, []), menu_frame(spark, ("burger", "tea")), sites)
