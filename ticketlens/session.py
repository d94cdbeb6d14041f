"""Session helpers: shared checkpoint folder, persistence and scratch paths."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "ticketlens", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    Settings already present in the cluster configuration win; this only
    fills gaps, which is what a local run or a test needs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  Where it is unset,
    a folder in the session's warehouse is used, which all machines share too.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    shared = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ticketlens-checkpoints"
    spark.sparkContext.setCheckpointDir(shared)
    return spark.sparkContext.getCheckpointDir() or shared


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ticketlens-{name}-{uuid.uuid4().hex[:12]}"


def persist(df: DataFrame) -> DataFrame:
    """Keep a frame that several jobs scan; spills to disk rather than failing.

    Lost blocks are recomputed from the (short) lineage, so losing an
    executor costs time, not correctness.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state, such as the ids it has seen, is kept in RocksDB and so may exceed the memory.

    A stream takes its settings when it starts, so the session's own are put back at once.
    A checkpoint goes on with the kind of state it was begun with.
    """
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
