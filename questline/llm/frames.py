"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys to look for fall into this many slots.  The set of used slots is at most this large
# whatever the input, so it can be broadcast; it spares the rows in other slots the shuffle.
SLOTS = 1 << 20


# Folder for the tables of the computation that runs at the moment; None outside ``settled``.
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which the driver and all executors can reach."""
    root = _workspace.get() or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder: later reads neither repeat its work nor depend on its executors."""
    return _stored(df, shared_dir(df.sparkSession, purpose))


def settled(spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """What ``compute`` returns, written like ``written``; the tables it wrote on the way are then removed."""
    target, steps = shared_dir(spark, purpose), shared_dir(spark, f"{purpose}-steps")
    outer = _workspace.set(steps)
    try:
        return _stored(compute(), target)
    finally:
        _workspace.reset(outer)
        folder = spark._jvm.org.apache.hadoop.fs.Path(steps)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``key`` is in the only column of the written table ``gone``.

    Only rows in a slot of ``gone`` are shuffled.  Rows with a null key stay.
    """
    name = gone.columns[0]
    slot = F.pmod(F.xxhash64(name), F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(gone.select(slot).distinct())
    own = F.pmod(F.xxhash64(key), F.lit(SLOTS)) == slots["slot"]
    suspects = docs.join(slots, own, "left_semi")
    keys = gone.select(F.col(name).alias("gone_key"))
    return docs.join(slots, own, "left_anti").unionByName(suspects.join(keys, key == keys["gone_key"], "left_anti"))


def mapped_schema(docs: DataFrame, kept: list[str], added: str) -> T.StructType:
    """Schema of ``kept`` columns of ``docs`` followed by the ``added`` ones (DDL)."""
    return T.StructType([docs.schema[c] for c in kept] + list(T.StructType.fromDDL(added).fields))
