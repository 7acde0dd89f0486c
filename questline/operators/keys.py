"""Dense surrogate keys and running totals without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead rows are range-partitioned on the order (Spark samples the
keys, so partitions are balanced even when one key range is dense), sorted
inside each partition and tagged with their position there.  Per-partition
counts, one row per partition, give the offsets.  The tagged rows are
checkpointed first so counting and numbering see the same layout even if an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.session import reliable_checkpoint

_PART = "_ql_part"
_POS = "_ql_pos"
_TIE = "_ql_tie"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    # The range partitioner samples its input in a job of its own; keeping the
    # input for the checkpoint job that follows saves computing it twice.
    # Rows equal on the whole order (repeated copies) are interchangeable; the
    # scan position breaks their ties so that even a group of copies holding a
    # large share of the rows spreads over several range partitions.
    source = df.withColumn(_TIE, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    order = [*order, F.col(_TIE).asc()]
    try:
        ranged = source.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
        # monotonically_increasing_id is (partition << 33) + position within the partition.
        tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        )
        return reliable_checkpoint(tagged.drop(_TIE))
    finally:
        source.unpersist()


def _offsets(tagged: DataFrame, weight: Column, name: str) -> DataFrame:
    """Exclusive running total of ``weight`` over partitions, one row per partition.

    The per-partition totals are collected once (their number is the
    partition count, not the row count) and come back as a small local table,
    so every later use of the keyed rows joins a constant instead of
    recomputing the totals.
    """
    totals = sorted(
        (r[_PART], int(r["_ql_w"] or 0)) for r in tagged.groupBy(_PART).agg(F.sum(weight).alias("_ql_w")).collect()
    )
    rows, running = [], 0
    for part, total in totals:
        rows.append((part, running))
        running += total
    return tagged.sparkSession.createDataFrame(rows, f"{_PART} int, {name} long")


def with_dense_key(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in the given order (rows equal on ``order`` get consecutive keys)."""
    tagged = _ranged(df, order, partitions)
    offsets = _offsets(tagged, F.lit(1).cast("long"), "_ql_off")
    keyed = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("_ql_off") + F.col(_POS) + F.lit(1)).cast("bigint")
    )
    return keyed.drop(_PART, _POS, "_ql_off")


def with_running_total(
    df: DataFrame, order: list[Column], weight: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly before this one in ``order``."""
    tagged = _ranged(df, order, partitions)
    offsets = _offsets(tagged, F.col(weight).cast("long"), "_ql_off")
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("_ql_off") + F.coalesce(F.sum(F.col(weight).cast("long")).over(within), F.lit(0))
    )
    return totals.drop(_PART, _POS, "_ql_off")
