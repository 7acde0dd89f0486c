"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Each pass hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones too, until all components are stars; the
    number of passes grows with the logarithm of the longest path.  A pass
    writes its edges to the shared folder, so lineage stays short.
    """
    current = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _hung(large)
        current = written(
            small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b"))).distinct(),
            "edges",
        )


def _hung(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest of a and its neighbours."""
    low = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(low, "a")
