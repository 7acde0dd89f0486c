"""Spark session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "questline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, so lineage can be
    cut and a lost executor never forces recomputation of a whole job.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark).rstrip('/')}/questline/{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings, but with views and settings of its own from now on."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


# Rows of the log for each shuffle partition at most, so that a task's share stays the same however long the log.
ROWS_PER_PARTITION = 500_000

# Bytes that one task reads at most.  Spark's own limits are larger: below them a task's share, and with it the
# memory for sorting and grouping, grows with the log, above all that of an account with a tenth of all rows.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def roomy_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session whose tasks stay small over ``rows``; the caller's own if they are few.

    It has shuffle partitions enough, as adaptive execution merges those that turn out small but never adds any.
    Where the caller's settings keep tasks smaller still, they stay.
    """
    if rows <= ROWS_PER_PARTITION:
        return spark
    session = own_session(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.shuffle.partitions", max(partitions, -(-rows // ROWS_PER_PARTITION)))
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in TASK_BYTES.items():
        session.conf.set(key, min(most, as_bytes(spark.conf.get(key))))
    return session


# Streaming state on each executor's disk, so it may outgrow memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def streaming_session(spark: SparkSession) -> SparkSession:
    """A session for streams, with the caller's shuffle partitions and state on disk; the caller's own stays as it is."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for key, value in STATE_ON_DISK.items():
        session.conf.set(key, value)
    return session
