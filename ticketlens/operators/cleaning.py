"""Validation of the raw till feed.

Redelivered copies of a line share its ``line_id`` and are equal, so one
row per ``line_id`` is kept.  Item names are normalised (NFC, stripped,
lower case) and checked against the normalised menu; counts must be
positive; the store must be in the registry; the order time must be set.
Each failing line goes to the quarantine with the first rule it breaks,
so every distinct ``line_id`` lands in exactly one of the two outputs.

Both outputs come from one checked frame, and both small dimension
tables (menu, store registry) are broadcast behind a size check, so the
heavy side is scanned once and shuffled once (for the ``line_id``
de-duplication).  That shuffle deals the lines by ticket, so grouping
clean lines by ticket needs no other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import normalise_python, with_normalised_name
from ticketlens.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, parts_for
from ticketlens.session import persist

CLEAN_COLUMNS = ["line_id", "ticket_id", "item_name", "item_count", "location",
                 "order_timestamp", "lat", "long", "ingested_at"]
QUARANTINE_COLUMNS = ["line_id", "ticket_id", "reason", "raw_item_name", "ingested_at"]

# Validation rules in the order they are tested; a line's reason is the first that fails.
RULES = ["null_item", "unknown_item", "null_count", "bad_count",
         "null_location", "unknown_location", "null_time"]


@dataclass(frozen=True)
class CheckedLines:
    """The checked lines as one frame (``status`` 'clean' or 'quarantine'), and both views of it."""

    table: DataFrame
    clean: DataFrame
    quarantine: DataFrame


def clean_view(table: DataFrame) -> DataFrame:
    return table.where(F.col("status") == "clean").select(*CLEAN_COLUMNS)


def quarantine_view(table: DataFrame) -> DataFrame:
    return table.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Copies of a line are equal rows, so a ``distinct`` over the columns
    validation needs gives one row per line.  It plans a partial hash
    aggregation, and the free-text ``note`` never enters the shuffle.
    """
    return lines.select(*[c for c in lines.columns if c != "note"]).distinct()


def item_names(lines: DataFrame) -> DataFrame | None:
    """Every different item name of ``lines`` (``raw_name``) and its normalised form; None if they are too many to broadcast."""
    raw = lines.select(F.col("item_name").alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    names = persist(with_normalised_name(raw, "raw_name", "norm_name"))
    return names if names.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT else None


def menu_names(menu: DataFrame) -> DataFrame:
    """Distinct normalised menu names, column ``menu_name``.

    Every item is a position of the feature vectors, so the distinct names are
    collected and normalised with the same rules as the lines; no Python
    worker is started for the menu.
    """
    raw = menu.select("item_name").where(F.col("item_name").isNotNull()).distinct().collect()
    names = sorted({normalise_python(r[0]) for r in raw})
    return menu.sparkSession.createDataFrame([(n,) for n in names], "menu_name string")


def registry_locations(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("location").alias("site_location")).where(
        F.col("site_location").isNotNull()).distinct()


def check_lines(lines: DataFrame, menu: DataFrame, sites: DataFrame,
                deduplicate: bool = True, known: DataFrame | None = None) -> CheckedLines:
    """Split raw lines into clean lines and quarantined lines.

    ``known`` holds the normalised form of every name (see ``item_names``). Without
    it, each line's name is normalised by itself.
    """
    base = lines
    if deduplicate:
        # Copies of a line belong to the same ticket.
        base = distinct_lines(lines.repartition(parts_for(lines.sparkSession, lines.count()), "ticket_id"))
    if known is None:
        base = with_normalised_name(base, "item_name", "norm_name")
    else:
        base = base.join(F.broadcast(known), base["item_name"] == known["raw_name"], "left").drop("raw_name")
    names = bounded_broadcast(menu_names(menu))
    stores = bounded_broadcast(registry_locations(sites))
    joined = (base
              .join(names, base["norm_name"] == names["menu_name"], "left")
              .join(stores, base["location"] == stores["site_location"], "left"))
    reason = (F.when(F.col("item_name").isNull(), F.lit("null_item"))
              .when(F.col("menu_name").isNull(), F.lit("unknown_item"))
              .when(F.col("item_count").isNull(), F.lit("null_count"))
              .when(F.col("item_count") <= 0, F.lit("bad_count"))
              .when(F.col("location").isNull(), F.lit("null_location"))
              .when(F.col("site_location").isNull(), F.lit("unknown_location"))
              .when(F.col("order_timestamp").isNull(), F.lit("null_time")))
    checked = joined.withColumn("reason", reason)
    table = checked.select(
        "line_id", "ticket_id", F.col("norm_name").alias("item_name"), F.col("item_name").alias("raw_item_name"),
        "item_count", "location", "order_timestamp", "lat", "long", "ingested_at", "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"))
    return CheckedLines(table, clean_view(table), quarantine_view(table))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered in two or more rows, with their number of copies."""
    return (lines.groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("ticket_id").alias("ticket_id"),
                 F.first("ingested_at").alias("ingested_at"))
            .where(F.col("copies") >= 2)
            .select("line_id", "ticket_id", "copies", "ingested_at"))


def repeated_ticket_items(clean: DataFrame) -> DataFrame:
    """(ticket, item) pairs found on two or more clean lines.

    The aggregation is partial on the map side; ``line_ids`` is only built
    for pairs that really repeat, after the count has been filtered.
    """
    pairs = (clean.groupBy("ticket_id", "item_name")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("item_count").alias("total_count"))
             .where(F.col("lines") >= 2))
    ids = (clean.join(pairs.select("ticket_id", "item_name"), ["ticket_id", "item_name"], "left_semi")
           .groupBy("ticket_id", "item_name")
           .agg(F.array_sort(F.collect_list("line_id")).alias("line_ids")))
    return (pairs.join(ids, ["ticket_id", "item_name"])
            .select("ticket_id", "item_name", "lines",
                    F.col("total_count").cast("bigint").alias("total_count"), "line_ids"))


def multi_header_tickets(clean: DataFrame) -> DataFrame:
    """Tickets whose clean lines carry more than one (store, order time) pair."""
    headers = (clean.groupBy("ticket_id", "location", "order_timestamp")
               .agg(F.min("order_timestamp").alias("ts")))
    return (headers.groupBy("ticket_id")
            .agg(F.count(F.lit(1)).alias("headers"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("headers") > 1))


def late_lines(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Lines that reached the feed more than ``threshold_seconds`` after their order time,
    counted per store and order date (a null store is its own group)."""
    # Subtracting two timestamp_ntz values compares wall clocks; timestampdiff would convert them
    # with the session's time zone first.
    delay = F.expr("CAST(CAST(CAST(ingested_at - order_timestamp AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 "
                   "AS BIGINT)")
    return (distinct_lines(lines)
            .where(F.col("order_timestamp").isNotNull())
            .withColumn("delay_us", delay)
            .where(F.col("delay_us") > F.lit(threshold_seconds * 1_000_000))
            .groupBy("location", F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max(F.floor(F.col("delay_us") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds")))
