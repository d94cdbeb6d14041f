"""The ticket feature table kept current from the till feed read as a stream.

Query: ``readStream`` of the feed with its declared schema, then
``dropDuplicates("line_id")``: Structured Streaming keeps the seen line
ids in its checkpointed state store, so a copy arriving in a later
micro-batch, or a batch replayed after a restart, adds nothing.  No
watermark is set, because lines may arrive days late and must still
update their ticket.

Each micro-batch is merged into a feature store (``plans/feature_store.py``),
which checks its lines, quarantines the invalid ones and rewrites only the
buckets of changed tickets; no earlier line is read again.  The store keeps
the name of every batch, made of the checkpoint folder and the batch id, so a
batch that is replayed after it was merged is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.plans.feature_store import BUCKETS, create_store, merge_lines
from ticketlens.session import start_with_state_on_disk
from ticketlens.sources.tables import TICKET_LINES_SCHEMA


def start_feature_stream(spark: SparkSession, source: str, menu: DataFrame, sites: DataFrame,
                         store: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, buckets: int = BUCKETS):
    """Start the streaming query, which creates the feature store at ``store`` or goes on with it."""
    create_store(spark, menu, store, buckets)
    reader = spark.readStream.schema(TICKET_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source).dropDuplicates(["line_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(spark, store, batch, menu, sites, batch=f"{checkpoint_dir}#{batch_id}", all_new=True)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_on_disk(spark, writer)
