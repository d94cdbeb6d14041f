"""Jobs over the till feed itself: scan, validation, redeliveries, stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import cleaning
from ticketlens.operators.approx import approx_daily_tickets
from ticketlens.operators.joins import bounded_broadcast
from ticketlens.operators.vocabulary import item_vocabulary_frame, item_vocabulary_list, store_vocabulary_frame
from ticketlens.plans.prepare import job_output, prepare
from ticketlens.sources.tables import read_menu_items


def ticket_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw till feed with its declared schema: every row and value as stored."""
    return prepare(spark, folder).lines


def write_checked_lines(spark: SparkSession, folder: str, output_dir: str | None = None):
    """Validate the feed once and write the clean lines and the quarantine side by side."""
    return prepare(spark, folder).write_checked(job_output(spark, "lines", output_dir))


def ticket_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid line, item names normalised; the quarantine is written beside it."""
    return write_checked_lines(spark, folder)[0]


def ticket_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct invalid line with the first rule it breaks, written beside the clean lines."""
    return write_checked_lines(spark, folder)[1]


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.redelivered_lines(prepare(spark, folder).lines)


def repeated_ticket_items(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repeated_ticket_items(prepare(spark, folder).clean)


def multi_header_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.multi_header_tickets(prepare(spark, folder).clean)


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines ingested more than an hour after their order time, per store and date."""
    return cleaning.late_lines(prepare(spark, folder).lines)


def item_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return item_vocabulary_frame(spark, item_vocabulary_list(read_menu_items(spark, folder)))


def store_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    return store_vocabulary_frame(spark, p.space.stores)


def store_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (location, lat, long) of the clean lines, null coordinates included."""
    return (prepare(spark, folder).clean
            .groupBy("location", "lat", "long")
            .agg(F.count(F.lit(1)).alias("lines")))


def store_registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Stores seen in the feed against the registry, with the largest coordinate offset."""
    p = prepare(spark, folder)
    pairs = (p.clean.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
             .select("location", "lat", "long").distinct())
    feed = p.clean.select("location").distinct().withColumn("in_feed", F.lit(True))
    feed_pairs = pairs.groupBy("location").agg(F.count(F.lit(1)).alias("feed_pairs"))
    registry = p.sites.select("location").distinct().withColumn("in_registry", F.lit(True))
    current = (p.sites.where(F.col("closed_on").isNull() & F.col("lat").isNotNull() & F.col("long").isNotNull())
               .select("location", F.col("lat").alias("r_lat"), F.col("long").alias("r_long")))
    offsets = (pairs.join(bounded_broadcast(current), "location")
               .groupBy("location")
               .agg(F.max(F.greatest(F.abs(F.col("lat") - F.col("r_lat")),
                                     F.abs(F.col("long") - F.col("r_long")))).alias("max_offset_deg")))
    return (feed.join(registry, "location", "full")
            .join(feed_pairs, "location", "left")
            .join(offsets, "location", "left")
            .select("location",
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
                    F.coalesce("feed_pairs", F.lit(0)).cast("bigint").alias("feed_pairs"),
                    "max_offset_deg"))


def approx_store_daily_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_tickets(prepare(spark, folder).clean)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the jobs above.

_CHECKED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM ticket_lines),
menu AS (SELECT DISTINCT lower(trim(nfc_normalize(item_name))) AS menu_name FROM menu_items),
sites AS (SELECT DISTINCT location AS site_location FROM store_sites),
checked AS (
  SELECT l.*, lower(trim(nfc_normalize(l.item_name))) AS norm_name,
         CASE WHEN l.item_name IS NULL THEN 'null_item'
              WHEN m.menu_name IS NULL THEN 'unknown_item'
              WHEN l.item_count IS NULL THEN 'null_count'
              WHEN l.item_count <= 0 THEN 'bad_count'
              WHEN l.location IS NULL THEN 'null_location'
              WHEN s.site_location IS NULL THEN 'unknown_location'
              WHEN l.order_timestamp IS NULL THEN 'null_time' END AS reason
  FROM lines l
  LEFT JOIN menu m ON lower(trim(nfc_normalize(l.item_name))) = m.menu_name
  LEFT JOIN sites s ON l.location = s.site_location)
"""

CLEAN_LINES_SQL = _CHECKED_LINES_SQL + """
SELECT line_id, ticket_id, norm_name AS item_name, item_count, location, order_timestamp, lat, long, ingested_at
FROM checked WHERE reason IS NULL
"""

QUARANTINED_LINES_SQL = _CHECKED_LINES_SQL + """
SELECT line_id, ticket_id, reason, item_name AS raw_item_name, ingested_at FROM checked WHERE reason IS NOT NULL
"""

RAW_LINES_SQL = "SELECT * FROM ticket_lines"

REDELIVERED_LINES_SQL = """
SELECT line_id, any_value(ticket_id) AS ticket_id, count(*)::BIGINT AS copies, any_value(ingested_at) AS ingested_at
FROM ticket_lines GROUP BY line_id HAVING count(*) >= 2
"""

REPEATED_TICKET_ITEMS_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """)
SELECT ticket_id, item_name, count(*)::BIGINT AS lines, sum(item_count)::BIGINT AS total_count,
       list(line_id ORDER BY line_id) AS line_ids
FROM clean GROUP BY ticket_id, item_name HAVING count(*) >= 2
"""

MULTI_HEADER_TICKETS_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """)
SELECT ticket_id, count(DISTINCT (location, order_timestamp))::BIGINT AS headers,
       min(order_timestamp) AS first_ts, max(order_timestamp) AS last_ts
FROM clean GROUP BY ticket_id HAVING count(DISTINCT (location, order_timestamp)) > 1
"""

LATE_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM ticket_lines WHERE order_timestamp IS NOT NULL),
d AS (SELECT location, CAST(order_timestamp AS DATE) AS order_date,
             epoch_us(ingested_at) - epoch_us(order_timestamp) AS delay_us FROM lines)
SELECT location, order_date, count(*)::BIGINT AS late_lines,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d WHERE delay_us > 3600000000 GROUP BY location, order_date
"""

ITEM_VOCABULARY_SQL = """
SELECT menu_name AS item_name, (row_number() OVER (ORDER BY menu_name) - 1)::INTEGER AS position
FROM (SELECT DISTINCT lower(trim(nfc_normalize(item_name))) AS menu_name FROM menu_items)
"""

STORE_VOCABULARY_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """)
SELECT location, (row_number() OVER (ORDER BY location) - 1)::INTEGER AS position, 'store_' || location AS flag_name
FROM (SELECT DISTINCT location FROM clean)
"""

STORE_COORDINATES_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """)
SELECT location, lat, long, count(*)::BIGINT AS lines FROM clean GROUP BY location, lat, long
"""

STORE_REGISTRY_MISMATCH_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """),
pairs AS (SELECT DISTINCT location, lat, long FROM clean WHERE lat IS NOT NULL AND long IS NOT NULL),
feed AS (SELECT DISTINCT location FROM clean),
reg AS (SELECT DISTINCT location FROM store_sites),
cur AS (SELECT location, lat AS r_lat, long AS r_long FROM store_sites
        WHERE closed_on IS NULL AND lat IS NOT NULL AND long IS NOT NULL),
locs AS (SELECT location FROM feed UNION SELECT location FROM reg)
SELECT l.location,
       l.location IN (SELECT location FROM reg) AS in_registry,
       l.location IN (SELECT location FROM feed) AS in_feed,
       (SELECT count(*) FROM pairs p WHERE p.location = l.location)::BIGINT AS feed_pairs,
       (SELECT max(greatest(abs(p.lat - c.r_lat), abs(p.long - c.r_long)))
          FROM pairs p JOIN cur c ON p.location = c.location WHERE p.location = l.location) AS max_offset_deg
FROM locs l
"""
