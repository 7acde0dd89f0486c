"""Small plan helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.session import reliable_checkpoint

# Lookups of up to this many rows are sent to every executor: about 100 MB of titles, instead of a shuffle of the log.
BROADCAST_ROWS = 1_000_000


def small_lookup(df: DataFrame) -> DataFrame:
    """``df`` worked out and counted, and marked for broadcast if it is small; otherwise joins shuffle as usual."""
    done = reliable_checkpoint(df)
    return F.broadcast(done) if done.count() <= BROADCAST_ROWS else done


def unique_lookup(df: DataFrame, key: str, message: str) -> DataFrame:
    """A lookup side with one row per non-null ``key``; fails on a repeat."""
    repeated = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).first()
    if repeated is not None:
        raise ValueError(f"{message}: {repeated[0]!r}")
    return df


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row results into one row without a join.

    Each input contributes its own columns; the union has one row per input
    with NULL elsewhere, and a global max picks each column's single value.
    """
    columns: list[str] = []
    for frame in frames:
        columns.extend(c for c in frame.columns if c not in columns)
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def asc_last(*cols: str) -> list[Column]:
    """Ascending order with NULLs after every value."""
    return [F.col(c).asc_nulls_last() for c in cols]
