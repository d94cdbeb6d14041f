"""A feature table that takes newly arrived lines and rewrites only what they change.

A store folder deals tickets into hash buckets and holds

* ``settings``: the number of buckets and the item names behind ``counts``;
* ``lines/<part>/bucket=<b>``: the checked lines, clean and quarantined, that each merge brought;
* ``tickets/<part>/bucket=<b>``: the ticket rows of a bucket as one merge left them;
* ``changes``: which buckets each merge wrote, and in which part.

Merging new lines drops those whose ``line_id`` the store has, which must be in the same
bucket, since copies of a line share their ticket. The others are checked and added to the
ticket rows of their buckets. Each row keeps the counts of its own header's lines next to
those of the whole ticket, so old lines are never read again: a late line adds to the counts
of its ticket and may add a header. Other buckets are neither read nor written.

A merge becomes visible with its rows in ``changes``, which it writes last, in one file. One
that stops before leaves the table as it was and can simply be repeated; merging the same
lines twice changes nothing. Earlier versions stay readable. Only one merge may run at a time.

Store flags are laid out when the table is read, so a new store rewrites no row. Choose
``buckets`` so that the ticket rows of one bucket suit one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import check_lines, clean_view, distinct_lines
from ticketlens.operators.features import HEADER_KEY, hour_of_day, layout_features
from ticketlens.operators.vocabulary import item_vocabulary_list, store_vocabulary_list

BUCKETS = 64

SETTINGS = "buckets int, items array<string>"
CHANGES = "version long, batch string, part string, bucket int, has_tickets boolean"
LINES = ("line_id long, ticket_id long, item_name string, raw_item_name string, item_count long, "
         "location string, order_timestamp timestamp_ntz, lat double, long double, "
         "ingested_at timestamp_ntz, reason string, status string")
TICKETS = ("ticket_id long, location string, order_timestamp timestamp_ntz, own_counts array<long>, "
           "counts array<long>, hour int")


def create_store(spark: SparkSession, menu: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """An empty store for the items of ``menu``; a store that is there already stays as it is."""
    settings = spark.createDataFrame([(buckets, item_vocabulary_list(menu))], SETTINGS)
    settings.coalesce(1).write.mode("ignore").parquet(f"{store}/settings")
    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(f"{store}/changes")


def build_store(spark: SparkSession, lines: DataFrame, menu: DataFrame, sites: DataFrame, store: str,
                buckets: int = BUCKETS) -> str:
    """A new store at ``store`` that holds ``lines``."""
    create_store(spark, menu, store, buckets)
    merge_lines(spark, store, lines, menu, sites)
    return store


def merge_lines(spark: SparkSession, store: str, lines: DataFrame, menu: DataFrame, sites: DataFrame,
                batch: str | None = None, all_new: bool = False) -> None:
    """Merge raw ``lines`` into the store.

    ``batch`` names the lines: if the store has merged a batch of that name, nothing happens.
    ``all_new`` says that every line comes once and is not in the store yet.
    """
    buckets, items = spark.read.schema(SETTINGS).parquet(f"{store}/settings").first()
    if items != item_vocabulary_list(menu):
        raise ValueError(f"the menu's items differ from those of the feature store at {store}; build a new store")
    last, merged = _changes(spark, store).agg(F.max("version"), F.count_if(F.col("batch") == F.lit(batch))).first()
    if merged:
        return
    version = 0 if last is None else last + 1
    bucket = _bucket(buckets)
    if not all_new:
        touched = [r[0] for r in lines.select(bucket).distinct().collect()]
        seen = _read(spark, LINES, _line_paths(spark, store, touched)).select("line_id")
        lines = distinct_lines(lines).join(seen, "line_id", "left_anti")
    part = uuid.uuid4().hex
    checked = check_lines(lines, menu, sites, deduplicate=False).table.withColumn("bucket", bucket)
    checked.repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/lines/{part}")

    written = spark.read.schema(f"{LINES}, bucket int").parquet(f"{store}/lines/{part}")
    found = written.groupBy("bucket").agg(F.max(F.col("status") == "clean").alias("has_tickets")).collect()
    changed = [r["bucket"] for r in found if r["has_tickets"]]
    if changed:
        old = _read(spark, TICKETS, _ticket_paths(spark, store, changed))
        (_add_lines(old, clean_view(written), items).withColumn("bucket", bucket).repartition("bucket")
         .transform(_whole_tickets, len(items)).write.partitionBy("bucket").parquet(f"{store}/tickets/{part}"))
    if found:
        rows = [(version, batch, part, r["bucket"], r["has_tickets"]) for r in found]
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(f"{store}/changes")


def read_features(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The feature table as it stands, or as it stood after the merge ``version``."""
    rows = _read(spark, TICKETS, _ticket_paths(spark, store, version=version))
    return layout_features(rows, store_vocabulary_list(rows))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("ticket_id"), F.lit(buckets)).cast("int").alias("bucket")


def _changes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(f"{store}/changes")


def _line_paths(spark: SparkSession, store: str, buckets: list[int]) -> list[str]:
    rows = _changes(spark, store).filter(F.col("bucket").isin(buckets)).select("part", "bucket").collect()
    return [f"{store}/lines/{part}/bucket={bucket}" for part, bucket in rows]


def _ticket_paths(spark: SparkSession, store: str, buckets: list[int] | None = None,
                  version: int | None = None) -> list[str]:
    """The newest ticket rows of each bucket."""
    changes = _changes(spark, store).filter("has_tickets")
    if buckets is not None:
        changes = changes.filter(F.col("bucket").isin(buckets))
    if version is not None:
        changes = changes.filter(F.col("version") <= version)
    newest = changes.groupBy("bucket").agg(F.max_by("part", "version").alias("part")).collect()
    return [f"{store}/tickets/{r['part']}/bucket={r['bucket']}" for r in newest]


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _add_lines(old: DataFrame, clean: DataFrame, items: list[str]) -> DataFrame:
    """Headers with the counts of their own lines, ``_i0`` on, old and new ones added up."""
    counts = F.array(*[F.when(F.col("item_name") == name, F.col("item_count")).otherwise(0) for name in items])
    rows = old.select(*HEADER_KEY, "own_counts").unionByName(
        clean.select(*HEADER_KEY, counts.cast("array<long>").alias("own_counts")))
    return rows.groupBy(*HEADER_KEY).agg(*[F.sum(F.col("own_counts")[i]).alias(f"_i{i}") for i in range(len(items))])


def _whole_tickets(headers: DataFrame, n_items: int) -> DataFrame:
    """Ticket rows; the window needs no shuffle where rows are already dealt by bucket."""
    ticket = Window.partitionBy("bucket", "ticket_id")
    own = [F.col(f"_i{i}") for i in range(n_items)]
    return headers.select(*HEADER_KEY, F.array(*own).cast("array<long>").alias("own_counts"),
                          F.array(*[F.sum(c).over(ticket) for c in own]).cast("array<long>").alias("counts"),
                          hour_of_day("order_timestamp").alias("hour"), "bucket")
