"""Segment profiles, group modes and shares.

A profile aggregates each feature by its own rule: mean item counts and
hour, and the group's tickets at every store.  Rows are first added up per
group and store, which leaves few rows, and then per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.vocabulary import FeatureSpace

def group_profile(features: DataFrame, group, space: FeatureSpace,
                  hour_mean: bool = True, store_tickets: bool = True,
                  group_alias: str | None = None) -> DataFrame:
    """One row per non-null group value (or value combination), ascending.

    ``group`` is a column name or a list of them.  ``features`` needs the
    columns location, counts and hour, the latter two without nulls.  Columns: the group column(s), tickets,
    item_means, [hour_mean], [store_tickets].
    """
    groups = [group] if isinstance(group, str) else list(group)
    rows = features
    for g in groups:
        rows = rows.where(F.col(g).isNotNull())
    values = {f"_i{i}": F.element_at("counts", i + 1) for i in range(len(space.items))} | {"_hour": F.col("hour")}
    per_store = rows.groupBy(*groups, F.col("location").alias("_store")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(v).alias(name) for name, v in values.items()])

    def mean(name: str) -> Column:
        return F.sum(name).cast("double") / F.sum("_rows").cast("double")

    aggs = [F.sum("_rows").alias("tickets"),
            F.array(*[mean(f"_i{i}") for i in range(len(space.items))]).alias("item_means")]
    if hour_mean:
        aggs.append(mean("_hour").alias("hour_mean"))
    if store_tickets:
        at_store = F.when(F.col("_store").isNotNull(), F.struct("_store", "_rows"))
        aggs.append(F.map_from_entries(F.collect_list(at_store)).alias("_by_store"))
    prof = per_store.groupBy(*groups).agg(*aggs)
    if store_tickets:
        codes = F.array(*[F.lit(c) for c in space.stores]).cast("array<string>")
        prof = prof.withColumn("store_tickets", F.transform(
            codes, lambda c: F.coalesce(F.try_element_at("_by_store", c), F.lit(0).cast("bigint")))).drop("_by_store")
    return prof.withColumnRenamed(groups[-1], group_alias or groups[-1]).orderBy(*groups[:-1], group_alias or groups[-1])


def group_modes(df: DataFrame, group: str, value: str, count_name: str = "tickets") -> DataFrame:
    """Most frequent ``value`` per ``group``, every tied value kept; nulls ignored.

    Counting is a partial aggregation; the rank window then runs over the
    (group, value) counts only, never over raw rows.
    """
    counts = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias(count_name)))
    w = Window.partitionBy(group)
    return (counts.withColumn("_max", F.max(count_name).over(w))
            .where(F.col(count_name) == F.col("_max"))
            .drop("_max")
            .orderBy(group, value))


def shares(df: DataFrame, group: str, label: str, label_alias: str | None = None) -> DataFrame:
    """Rows per (group, label) and their share of the group's rows."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("tickets"))
    w = Window.partitionBy(group)
    out = counts.withColumn("share", F.col("tickets") / F.sum("tickets").over(w))
    if label_alias:
        out = out.withColumnRenamed(label, label_alias)
    return out
