"""Running totals inside groups that may hold any share of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 20_000
LEAST_PARTS = 32


def parts_for(rows: int) -> int:
    """Into how many parts to hash the groups so that each part fits in a task."""
    return max(LEAST_PARTS, -(-rows // ROWS_PER_PART))


def running_total(rows: DataFrame, group: str, part: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``part``, then ``order``. Only the totals of whole
    parts meet per group; the rows themselves are summed part by part, so a
    group that holds a third of the table still spreads over many tasks.
    ``group`` and ``part`` must not be null.
    """
    earlier = Window.partitionBy("t_group").orderBy("t_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(F.col(group).alias("t_group"), F.col(part).alias("t_part"))
              .agg(F.sum(value).alias("t_sum"))
              .withColumn("t_before", F.coalesce(F.sum("t_sum").over(earlier), F.lit(0))).drop("t_sum"))
    within = (Window.partitionBy(group, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("t_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, (F.col(group) == F.col("t_group")) & (F.col(part) == F.col("t_part")))
            .withColumn(out, F.col("t_before") + F.col("t_within"))
            .drop("t_group", "t_part", "t_before", "t_within"))
