"""Table scans with declared schemas.

Every scan names its columns and types up front instead of inferring
them.  Before the scan, the schema that Spark finds is compared with the
declaration, so that a missing column or a column of an unreadable type
fails with an error naming it.  A table of many files may still have some
without a column, which Spark would read as nulls.  So the scan declares a
value for absent columns that no row holds, and fails with the column's name
where it meets one.  Every task checks the files it reads, and only the
columns it reads.  Extra columns are ignored: the declared schema is
the ``ReadSchema`` of the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICKET_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_count", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("order_timestamp", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

TICKET_WAITS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("service_mode", T.StringType()),
    T.StructField("placed_at", T.TimestampNTZType()),
    T.StructField("wait_minutes", T.DoubleType()),
])

STORE_SITES_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("seats", T.IntegerType()),
])

MENU_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

# Integral and floating widenings the Parquet reader performs losslessly.
_WIDENINGS = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


# What the scan returns for a column that a file does not have, as SQL.
_ABSENT = {
    T.LongType: "-9223372036854775808L",
    T.IntegerType: "-2147483648",
    T.DoubleType: "double('-1.7976931348623157E308')",
    T.StringType: "'\u0001absent\u0001'",
    T.DateType: "date'0001-01-01'",
    T.TimestampNTZType: "timestamp_ntz'0001-01-01 00:00:00'",
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an unreadable type."""


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``<name>.parquet`` file or folder."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"table {table!r} has no column {field.name!r}")
        stored = by_name[field.name]
        allowed = _WIDENINGS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(stored, allowed):
            raise SchemaMismatch(
                f"table {table!r} column {field.name!r} is {stored.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}")


def _present(field: T.StructField, table: str) -> Column:
    """The column; the job fails where a file does not have it."""
    error = F.raise_error(F.lit(f"a file of table {table!r} has no column {field.name!r}"))
    absent = F.col(field.name) == F.expr(_ABSENT[type(field.dataType)])
    return F.when(absent, error).otherwise(F.col(field.name)).alias(field.name, metadata={})


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  table: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; fail naming the column on a mismatch."""
    table = table or os.path.basename(path.rstrip("/"))
    if fmt == "parquet":
        try:
            found = spark.read.parquet(path).schema
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise FileNotFoundError(f"table {table!r} not found at {path}") from exc
            raise
        check_schema(found, schema, table)
        marked = T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"EXISTS_DEFAULT": _ABSENT[type(f.dataType)]})
                               for f in schema.fields])
        return spark.read.schema(marked).parquet(path).select(*[_present(f, table) for f in schema.fields])
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def read_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "ticket_lines"), TICKET_LINES_SCHEMA, "ticket_lines")


def read_ticket_waits(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "ticket_waits"), TICKET_WAITS_SCHEMA, "ticket_waits")


def read_store_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "store_sites"), STORE_SITES_SCHEMA, "store_sites")


def read_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "menu_items"), MENU_ITEMS_SCHEMA, "menu_items")


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "events"), EVENTS_SCHEMA, "events")
