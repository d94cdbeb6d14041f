"""Intermediate tables in the folder that every machine of the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir`` (the warehouse folder where that is unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when it ends.

    What is needed later must be written with ``lasting`` before that.
    """
    made: list[str] = []
    _temporary.append(made)
    try:
        yield
    finally:
        _temporary.remove(made)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def lasting(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table in the shared folder that stays, and read it back."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a table read from the shared folder.

    This cuts the lineage, so a lost executor costs only the tasks it ran,
    and gives the optimizer the table's true size for later joins.
    """
    path = shared_folder(df.sparkSession, name)
    if _temporary:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
