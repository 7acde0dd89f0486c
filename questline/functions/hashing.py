"""Seeded, repeatable ranking keys.

Exact-size random draws (experiment arms, the train/test split) rank rows by
the MD5 of ``"<seed>:<purpose>:<id>"``.  The hash is a pure function of the
row, so the draw is the same on any partitioning and can be repeated in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, purpose: str, id_col: Column) -> Column:
    """Lower-case hex MD5 of ``seed:purpose:id`` (id as decimal text)."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), id_col.cast("string")))
