"""Vocabularies: the ordered item and store codes that define feature positions.

A vocabulary is the one thing the Spark driver must know to lay out
feature vectors, so it is learnt by one ``distinct`` and collected.  A
single feature row has one number for every entry, so the driver never
holds more than a row does.  Order is ascending Unicode code point, which
is also Spark's (UTF-8 byte) string order, so ``'10' < '2'``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.operators.cleaning import menu_names

STORE_PREFIX = "store_"


def _collect_sorted(df: DataFrame, col: str) -> list[str]:
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


@dataclass(frozen=True)
class FeatureSpace:
    """Ordered item names and store codes: the layout of every feature vector."""

    items: tuple[str, ...]
    stores: tuple[str, ...]

    @property
    def flag_names(self) -> list[str]:
        return [STORE_PREFIX + s for s in self.stores]

    @property
    def feature_names(self) -> list[str]:
        return list(self.items) + ["hour"] + self.flag_names

    @property
    def width(self) -> int:
        return len(self.items) + 1 + len(self.stores)


def item_vocabulary_list(menu: DataFrame) -> list[str]:
    return _collect_sorted(menu_names(menu), "menu_name")


def store_vocabulary_list(clean: DataFrame) -> list[str]:
    return _collect_sorted(clean, "location")


def distinct_vocabulary_list(df: DataFrame, col: str) -> list[str]:
    return _collect_sorted(df, col)


def item_vocabulary_frame(spark: SparkSession, items) -> DataFrame:
    schema = T.StructType([T.StructField("item_name", T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame([(name, i) for i, name in enumerate(items)], schema)


def store_vocabulary_frame(spark: SparkSession, stores) -> DataFrame:
    schema = T.StructType([T.StructField("location", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("flag_name", T.StringType())])
    return spark.createDataFrame([(code, i, STORE_PREFIX + code) for i, code in enumerate(stores)], schema)
