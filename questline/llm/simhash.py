"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint is cut into 2d + 1 segments laid out as a ring, where d is the
most bits that may differ.  If two fingerprints differ in at most d bits, some
chain of consecutive segments exists whose first l segments differ in at most
l * d / (2d + 1) bits, for every l.  The first two segments of such a chain are
therefore equal, which makes them a join key, and the later budgets drop most
candidates before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.llm.bpe import texts_of
from questline.llm.components import connected_components
from questline.llm.frames import mapped_schema, settled, without, written

BITS = 64
SEED = 42
# Candidates are paired up in buckets of at most this many fingerprints; larger ones are linked through midpoints.
PAIRED_BUCKET = 24
# Shingles whose bits are held unpacked at once.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()  # both only touch ASCII in bytes
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, BLOCK):
        counts += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits as a signed long) of every document; a null text counts as empty."""
    schema = mapped_schema(docs, [id_col], "fingerprint long")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in texts_of(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(compute, schema)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_segments(distance: int) -> list[int]:
    """Bit masks of the ring's segments, of nearly equal width."""
    m = 2 * distance + 1
    borders = [round(i * BITS / m) for i in range(m + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(borders, borders[1:])]


def _differing(mask: int) -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(_signed(mask))))


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``distance`` bits.

    Every link is a true one.  Where very many fingerprints share a key, not
    every pair gets its own link, but all pairs within the distance are
    connected through others: two fingerprints at most d bits apart have a
    common point half-way, and each point links its fingerprints to one of
    them.
    """
    segments = ring_segments(distance)
    m = len(segments)
    lead = ceil(m / distance) - 1  # so many segments have no budget for a difference
    chains = [[segments[(i + k) % m] for k in range(m)] for i in range(m)]
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(c[:lead])))).alias("bits")) for i, c in enumerate(chains)])
    )
    keyed = written(prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*"), "simhash-keys")
    sizes = keyed.groupBy("start", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    shared = written(keyed.join(sizes, ["start", "bits"]), "simhash-buckets")

    few = shared.filter(F.col("size") <= PAIRED_BUCKET)
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.select("start", "bits", F.col("fingerprint").alias("b")), ["start", "bits"]).filter("a < b")
    within = [
        (F.col("start") == i) & reduce(Column.__and__, [_differing(sum(c[:n])) <= n * distance // m for n in range(lead + 1, m + 1)])
        for i, c in enumerate(chains)
    ]
    near = pairs.filter(reduce(Column.__or__, within)).filter(_differing((1 << BITS) - 1) <= distance).select("a", "b")

    home = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    away = [_signed(sum(1 << b for b in bits)) for bits in combinations(range(BITS), (distance + 1) // 2)] if distance % 2 else []
    crowded = shared.filter(F.col("size") > PAIRED_BUCKET).select("fingerprint").distinct()
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("flip"), F.lit(at_home).alias("home")) for group, at_home in ((home, True), (away, False)) for s in group]))
    points = crowded.select("fingerprint", steps.alias("step")).select("fingerprint", "step.home", F.col("fingerprint").bitwiseXOR(F.col("step.flip")).alias("point"))
    hubs = points.groupBy("point").agg(F.min(F.when(F.col("home"), F.col("fingerprint"))).alias("hub"), F.count("*").alias("n")).filter("n > 1 AND hub IS NOT NULL")
    through = points.join(hubs, "point").filter("fingerprint != hub").select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))
    return near.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by fingerprints at most ``distance`` bits apart.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable.  Texts without words,
    nulls included, have fingerprint zero and are linked like any other.  Null
    ids never name a component, unless it has no other.  An empty table gives
    an empty result.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "id"), "simhash")

    def components() -> DataFrame:
        distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
        if not distance:
            return distinct.withColumnRenamed("first_id", "component_id")
        roots = connected_components(link_fingerprints(distinct, distance))
        rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
        named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        return rooted.join(named, "root").select("fingerprint", "component_id")

    named = settled(docs.sparkSession, "simhash-groups", components)
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that a document of smaller id stands for.

    Rows that repeat an id all stay or all go; remove exact copies first.
    """

    def others() -> DataFrame:
        found = near_duplicates(docs, shingle_words, distance, id_col, text_col)
        return found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()

    return without(docs, F.col(id_col), settled(docs.sparkSession, "near-duplicates", others))
