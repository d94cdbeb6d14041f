"""Streaming jobs run to completion over whatever the source folder holds now.

Each call starts the query with an ``availableNow`` trigger and waits for
it; calling again with the same checkpoint after more files have arrived
resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.plans.feature_store import read_features
from ticketlens.plans.prepare import prepare
from ticketlens.streaming.features import start_feature_stream
from ticketlens.streaming.scoring import segment_counts, start_wait_scoring


def run_feature_stream(spark: SparkSession, source: str, table_folder: str, store: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the till-feed files now in ``source``; return the current feature table."""
    p = prepare(spark, table_folder)
    query = start_feature_stream(spark, source, p.menu, p.sites, store, checkpoint_dir,
                                 max_files_per_trigger)
    query.awaitTermination()
    return read_features(spark, store)


def store_segment_counts(spark: SparkSession, store: str, centres) -> DataFrame:
    """Rows per (store, segment) of the current streaming feature table against fixed centres."""
    return segment_counts(read_features(spark, store), centres)


def run_wait_scoring(spark: SparkSession, source: str, params: dict, output_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the wait-record files now in ``source``; return every scored record so far."""
    query = start_wait_scoring(spark, source, params, output_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(output_dir)
