"""Join helpers: broadcast a side only after its size has been checked, and deal rows to enough tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension side up to this many rows is shipped to every task; beyond it
# the join falls back to a shuffle join, which AQE may still convert at run time.
BROADCAST_ROW_LIMIT = 1_000_000

# So many rows, at most, are meant for one task; a smaller table is spread over parts of the second size.
TASK_ROWS = 250_000
SMALL_TASK_ROWS = 25_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check is a ``limit(max_rows + 1).count()`` job, so it stops early on
    a large side instead of counting it whole.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def parts_for(spark: SparkSession, rows: int) -> int:
    """Number of parts for a shuffle of ``rows`` rows.

    The session's number of shuffle partitions is fixed, so with it a task's memory
    would grow with the table. This number grows instead.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(rows / TASK_ROWS), min(usual, math.ceil(rows / SMALL_TASK_ROWS)))
