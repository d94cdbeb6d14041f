"""Jobs that build and describe the ticket feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import features as feat
from ticketlens.operators.profiles import group_profile
from ticketlens.plans.line_jobs import CLEAN_LINES_SQL, ITEM_VOCABULARY_SQL, STORE_VOCABULARY_SQL
from ticketlens.plans.prepare import job_output, prepare, write_table


def pivot_items(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    return feat.pivot_items(p.clean, p.space.items)


def ticket_headers(spark: SparkSession, folder: str) -> DataFrame:
    return feat.ticket_headers(prepare(spark, folder).clean)


def attach_ticket_header(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    return feat.attach_header(p.clean, p.space.items)


def ticket_hour(spark: SparkSession, folder: str) -> DataFrame:
    headers = feat.ticket_headers(prepare(spark, folder).clean)
    return headers.withColumn("hour", feat.hour_of_day("order_timestamp"))


def one_hot_store(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    return feat.one_hot_store(feat.ticket_headers(p.clean), p.space.stores)


def one_hot_decode_store(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    encoded = feat.one_hot_store(feat.ticket_headers(p.clean), p.space.stores)
    return encoded.select(*feat.HEADER_KEY, feat.decode_store("store_flags", p.space.stores).alias("store"))


def write_ticket_features(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Raw feed to written feature table; the quarantine of invalid lines is written beside it."""
    p = prepare(spark, folder)
    out = job_output(spark, "features", output_dir)
    p.write_checked(out)
    return write_table(feat.ticket_features(p.clean, p.space), f"{out}/ticket_features")


def ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    return write_ticket_features(spark, folder)


def hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day: tickets, mean item counts and tickets per store."""
    p = prepare(spark, folder)
    return group_profile(p.features, "hour", p.space, hour_mean=False)


def store_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: tickets, mean item counts, mean hour and share of all feature rows."""
    p = prepare(spark, folder)
    prof = group_profile(p.features, "location", p.space, store_tickets=False)
    total = p.features.count()
    return prof.withColumn("share", F.col("tickets") / F.lit(float(total)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.

_BASE_CTES = ("clean AS (" + CLEAN_LINES_SQL + "), items AS (" + ITEM_VOCABULARY_SQL + "), stores AS ("
              + STORE_VOCABULARY_SQL + "),\n"
              "sums AS (SELECT ticket_id, item_name, sum(item_count) AS s FROM clean GROUP BY ALL),\n"
              "ticket_counts AS (SELECT t.ticket_id, list(coalesce(s.s, 0)::BIGINT ORDER BY i.position) AS counts\n"
              "  FROM (SELECT DISTINCT ticket_id FROM clean) t CROSS JOIN items i\n"
              "  LEFT JOIN sums s ON s.ticket_id = t.ticket_id AND s.item_name = i.item_name GROUP BY t.ticket_id),\n"
              "headers AS (SELECT DISTINCT ticket_id, location, order_timestamp FROM clean),\n"
              "flags AS (SELECT h.ticket_id, h.location, h.order_timestamp,\n"
              "  list((st.location = h.location)::INTEGER ORDER BY st.position) AS store_flags\n"
              "  FROM headers h CROSS JOIN stores st GROUP BY ALL)\n")

PIVOT_ITEMS_SQL = "WITH " + _BASE_CTES + """
SELECT c.ticket_id, c.counts, (SELECT count(*) FROM clean l WHERE l.ticket_id = c.ticket_id)::BIGINT AS lines
FROM ticket_counts c
"""

TICKET_HEADERS_SQL = "WITH " + _BASE_CTES + "SELECT * FROM headers"

ATTACHED_HEADERS_SQL = "WITH " + _BASE_CTES + """
SELECT h.ticket_id, h.location, h.order_timestamp, c.counts FROM headers h JOIN ticket_counts c USING (ticket_id)
"""

HEADER_HOURS_SQL = "WITH " + _BASE_CTES + """
SELECT ticket_id, location, order_timestamp, hour(order_timestamp)::INTEGER AS hour FROM headers
"""

STORE_FLAGS_SQL = "WITH " + _BASE_CTES + "SELECT * FROM flags"

DECODED_STORES_SQL = "WITH " + _BASE_CTES + """
SELECT f.ticket_id, f.location, f.order_timestamp,
       (SELECT max_by(st.location, st.position) FROM stores st WHERE f.store_flags[st.position + 1] = 1) AS store
FROM flags f
"""

FEATURE_ROWS_SQL = "WITH " + _BASE_CTES + """
SELECT f.ticket_id, f.location, f.order_timestamp, c.counts, hour(f.order_timestamp)::INTEGER AS hour, f.store_flags,
       list_concat(c.counts::DOUBLE[], [hour(f.order_timestamp)::DOUBLE], f.store_flags::DOUBLE[]) AS features
FROM flags f JOIN ticket_counts c USING (ticket_id)
"""

_PROFILE_CTES = ("features AS (" + FEATURE_ROWS_SQL + "),\n"
                 "item_long AS (SELECT {g}, generate_subscripts(counts, 1) AS pos, unnest(counts) AS c FROM features),\n"
                 "item_means AS (SELECT {g}, list(m ORDER BY pos) AS item_means FROM\n"
                 "  (SELECT {g}, pos, avg(c)::DOUBLE AS m FROM item_long GROUP BY ALL) GROUP BY {g}),\n"
                 "flag_long AS (SELECT {g}, generate_subscripts(store_flags, 1) AS pos, unnest(store_flags) AS f\n"
                 "  FROM features),\n"
                 "store_tickets AS (SELECT {g}, list(s ORDER BY pos) AS store_tickets FROM\n"
                 "  (SELECT {g}, pos, sum(f)::BIGINT AS s FROM flag_long GROUP BY ALL) GROUP BY {g})\n")

HOUR_PROFILE_SQL = "WITH " + _PROFILE_CTES.format(g="hour") + """
SELECT t.hour, t.tickets, m.item_means, s.store_tickets
FROM (SELECT hour, count(*)::BIGINT AS tickets FROM features GROUP BY hour) t
JOIN item_means m USING (hour) JOIN store_tickets s USING (hour)
"""

STORE_PROFILE_SQL = "WITH " + _PROFILE_CTES.format(g="location") + """
SELECT t.location, t.tickets, m.item_means, t.hour_mean, t.tickets / (SELECT count(*) FROM features) AS share
FROM (SELECT location, count(*)::BIGINT AS tickets, avg(hour)::DOUBLE AS hour_mean FROM features GROUP BY location) t
JOIN item_means m USING (location)
"""
