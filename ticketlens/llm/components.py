"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.storage import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every node of ``edges`` (high > low) to the least node seen next to it.

    First each node's higher neighbours move to its least neighbour, then each
    node's lower ones do. Only least values meet per node, and the rows are
    joined back to them, so a node with any number of neighbours spreads over
    many tasks.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    moved = stored(both.filter("low > high").join(least, F.col("high") == F.col("node"))
                   .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct(), "edges")
    least = moved.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    lower = moved.join(least, F.col("high") == F.col("node")).filter("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return stored(lower.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct(),
                  "edges")


def component_roots(edges: DataFrame) -> DataFrame:
    """node and root, the least node it is connected to, for all nodes but the roots themselves.

    ``edges`` has the columns a and b, of a type that can be ordered.
    """
    now = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct(), "edges")
    state = None
    while True:
        # Stars are stable: then a pass changes neither the number of edges nor their sum.
        before = state
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        now = _towards_least(now)
