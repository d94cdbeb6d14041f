"""The transactions shape over the shared order tables (lineitem, part, orders, customer).

One row per (order, lower-case part type, derived store, derived order
time, derived coordinates) with the summed quantity, so the segmentation
jobs can run on order data that has no tills.  Order dates are all at
midnight, so an hour is derived from the order key; stores and
coordinates are derived from the customer's nation.  All four tables grow
with the data, so the lines are dealt to a number of tasks that grows with
them, by part for its type and by order for the rest.  Orders get their
customer's nation first, and the aggregation keeps the lines' last dealing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.operators.joins import bounded_broadcast, parts_for
from ticketlens.sources.tables import read_declared, table_path

LINEITEM = T.StructType([T.StructField("l_orderkey", T.LongType()), T.StructField("l_partkey", T.LongType()),
                         T.StructField("l_quantity", T.DoubleType())])
PART = T.StructType([T.StructField("p_partkey", T.LongType()), T.StructField("p_type", T.StringType())])
ORDERS = T.StructType([T.StructField("o_orderkey", T.LongType()), T.StructField("o_custkey", T.LongType()),
                       T.StructField("o_orderdate", T.TimestampNTZType())])
CUSTOMER = T.StructType([T.StructField("c_custkey", T.LongType()), T.StructField("c_nationkey", T.IntegerType())])


def transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    li = read_declared(spark, table_path(folder, "lineitem"), LINEITEM, "lineitem")
    part = read_declared(spark, table_path(folder, "part"), PART, "part")
    orders = read_declared(spark, table_path(folder, "orders"), ORDERS, "orders")
    cust = read_declared(spark, table_path(folder, "customer"), CUSTOMER, "customer")
    parts = parts_for(spark, li.count())
    types = bounded_broadcast(part)
    if types is part:
        li, types = li.repartition(parts, "l_partkey"), part.repartition(parts, "p_partkey")
    typed = li.join(types, li["l_partkey"] == part["p_partkey"]).select("l_orderkey", "p_type", "l_quantity")
    placed = (orders.join(cust, orders["o_custkey"] == cust["c_custkey"])
              .select("o_orderkey", "o_orderdate", "c_nationkey"))
    joined = typed.repartition(parts, "l_orderkey").join(
        placed.repartition(parts, "o_orderkey"), F.col("l_orderkey") == F.col("o_orderkey"))
    nation = F.col("c_nationkey") % 9
    keyed = joined.select(
        F.col("l_orderkey").alias("ticket_id"),
        F.lower("p_type").alias("item_name"),
        (nation + 1).cast("string").alias("location"),
        F.expr("timestampadd(HOUR, CAST(o_orderkey % 24 AS INT), o_orderdate)").alias("order_timestamp"),
        (F.lit(40) + nation).cast("double").alias("lat"),
        (F.lit(-80) - nation).cast("double").alias("long"),
        "l_quantity")
    return (keyed.groupBy("ticket_id", "item_name", "location", "order_timestamp", "lat", "long")
            .agg(F.sum("l_quantity").cast("bigint").alias("item_count"))
            .select("ticket_id", "item_name", "item_count", "location", "order_timestamp", "lat", "long"))
