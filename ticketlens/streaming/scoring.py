"""Streaming scores against fixed models.

* Wait records: ``readStream`` of the kitchen feed, resent records
  dropped across micro-batches by the checkpointed ``dropDuplicates``
  state, each usable wait scored with fixed mixture parameters, written
  by the exactly-once Parquet file sink.
* Store segment counts: the current streaming feature table scored
  against fixed k-means centres and counted per (store, segment); a ticket
  changed by a late line is counted once, in its final segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.density import component_logs, log_sum_exp
from ticketlens.operators import kmeans as km
from ticketlens.session import start_with_state_on_disk
from ticketlens.sources.tables import TICKET_WAITS_SCHEMA


def start_wait_scoring(spark: SparkSession, source: str, params: dict, output_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(TICKET_WAITS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    waits = (reader.parquet(source).dropDuplicates(["ticket_id"])
             .where(F.col("wait_minutes").isNotNull() & ~F.isnan("wait_minutes")))
    x = F.col("wait_minutes")
    l0, l1 = component_logs(x, params["u0"], params["u1"], params["std0"], params["std1"], params["alpha"])
    gamma = F.exp(l1 - log_sum_exp(l0, l1))
    scored = waits.select("ticket_id", gamma.alias("gamma")).withColumn(
        "component", F.when(F.col("gamma") > 0.5, 1).otherwise(0))
    writer = (scored.writeStream.format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True))
    return start_with_state_on_disk(spark, writer)


def segment_counts(features: DataFrame, centres) -> DataFrame:
    """Feature rows per (location, nearest fixed centre)."""
    scored = km.assign(features, centres, label_col="cluster")
    return scored.groupBy("location", "cluster").agg(F.count(F.lit(1)).alias("tickets"))
