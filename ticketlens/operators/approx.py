"""Approximate summaries for dashboards over the whole feed.

Both use Spark's mergeable sketches, so they aggregate partially on the
map side and never gather a group's rows in one place: HyperLogLog++ for
distinct tickets, and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps every group well
# inside a 5% relative error bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_tickets(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (location, order date): exact line count and estimated distinct tickets."""
    return (clean.groupBy("location", F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("ticket_id", rsd).cast("double").alias("tickets_approx")))


def approx_quantiles(df: DataFrame, value: str, groups, quantiles=(0.25, 0.5, 0.75, 0.99),
                     names=("p25", "p50", "p75", "p99"),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value``."""
    q = F.percentile_approx(value, list(quantiles), accuracy).alias("_q")
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q)
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
