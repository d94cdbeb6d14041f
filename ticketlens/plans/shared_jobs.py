"""Segmentation over the shared order tables, through the transactions view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.features import store_position, ticket_rows
from ticketlens.operators.profiles import group_profile
from ticketlens.operators.vectors import Layout, distinct_vectors
from ticketlens.operators.vocabulary import FeatureSpace, distinct_vocabulary_list
from ticketlens.plans.prepare import START_ORDER
from ticketlens.plans.segment_jobs import LABEL, given_start_fit, labelled
from ticketlens.session import persist
from ticketlens.sources.shared import transactions_view


def shared_transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_view(spark, folder)


def shared_segment_profile(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Fixed-start k-means profile of the order data: item vocabulary from the data, no validation."""
    tx = persist(transactions_view(spark, folder))
    space = FeatureSpace(tuple(distinct_vocabulary_list(tx, "item_name")),
                         tuple(distinct_vocabulary_list(tx, "location")))
    # A header without an order time or a store has no place in the feature space.
    rows = ticket_rows(tx, space.items).withColumn("hot", store_position("location", space.stores))
    features = persist(rows.where("hour is not null and hot is not null and forall(counts, x -> x is not null)"))
    layout = Layout(("counts", "hour"), "hot", len(space.stores))
    vectors, weighted = distinct_vectors(features, layout, START_ORDER)
    fit = given_start_fit(persist(vectors), space.width, weighted, k)
    return group_profile(labelled(features, fit, layout), LABEL, space, group_alias="cluster")


# Reference SQL (DuckDB) for the transactions view, used by the tests.
SHARED_TRANSACTIONS_SQL = """
SELECT l_orderkey AS ticket_id,
       lower(p_type) AS item_name,
       CAST(sum(l_quantity) AS BIGINT) AS item_count,
       CAST(c_nationkey % 9 + 1 AS VARCHAR) AS location,
       o_orderdate + INTERVAL '1' HOUR * CAST(o_orderkey % 24 AS INT) AS order_timestamp,
       CAST(40 + c_nationkey % 9 AS DOUBLE) AS lat,
       CAST(-80 - c_nationkey % 9 AS DOUBLE) AS long
FROM lineitem
JOIN part ON l_partkey = p_partkey
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
GROUP BY ALL
"""
