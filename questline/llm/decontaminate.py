"""Benchmark decontamination: find benchmark passages inside documents by a prefix-filtered set join.

Every benchmark item is cut into windows, and a window is the sequence of its
word shingles.  A document holds the window only if it holds all of them, so
it must hold the rarest one, and that one alone is joined.  What it finds must
leave room for the whole window on both sides, and is then compared with the
window shingle by shingle.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.llm.frames import settled, without, written

SHINGLE_WORDS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, with A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _shingles(words: Column, size: int) -> Column:
    """(size, position from 1, hash) of each run of ``size`` words."""

    def one(i: Column) -> Column:
        return F.struct(F.lit(size).alias("size"), i.alias("pos"), F.xxhash64(*[F.get(words, i - 1 + k) for k in range(size)]).alias("gram"))

    n = F.size(words)
    return F.when(n >= size, F.transform(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))), one))


def item_windows(benchmark: DataFrame, window_words: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the items: ``n`` words, ``size`` of their shingles, ``grams`` in order, and the ``items`` they occur in."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("words"))
    distinct = windows.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    by_size = F.coalesce(*[F.when(size == s, _shingles(F.col("words"), s)) for s in range(1, SHINGLE_WORDS + 1)])
    return distinct.select(F.size("words").alias("n"), size.alias("size"), by_size["gram"].alias("grams"), "items")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a benchmark window in a document: row ``key``, ``start``, ``n`` words, ``items``."""
    windows = written(item_windows(benchmark, window_words), "windows")
    grams = windows.select("size", F.explode("grams").alias("gram")).distinct()
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most SHINGLE_WORDS values
    text = docs.select(_row_key(id_col, text_col).alias("key"), words_of(F.col(text_col)).alias("words"))
    shingles = F.flatten(F.array_compact(F.array(*[_shingles(F.col("words"), s) for s in sizes or [1]])))
    # The word count is taken first: the words themselves must not go along with every shingle.
    counted = text.select("key", "words", F.size("words").alias("n_words"))
    found = counted.select("key", "n_words", F.explode(shingles).alias("at")).select("key", "n_words", "at.*")
    found = written(found.join(written(grams, "window-shingles"), ["size", "gram"]).distinct(), "benchmark-shingles")

    # Rarity over all documents; a window with a shingle that occurs nowhere drops out here.
    counts = found.groupBy("size", "gram").agg(F.count("*").alias("count"))
    each = windows.select("*", F.posexplode("grams").alias("offset", "gram"))
    rarest = (
        each.join(counts, ["size", "gram"], "left").groupBy("n", "size", "grams", "items")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "gram", "offset")).alias("rarest"))
        .filter("rarest.count > 0").select("n", "size", "grams", "items", "rarest.gram", "rarest.offset")
    )
    around = Window.partitionBy("key", "size").orderBy("pos").rangeBetween(1 - window_words, window_words - 1)
    placed = found.withColumn("near", F.collect_list(F.struct("pos", "gram")).over(around))
    start = F.col("pos") - F.col("offset")
    candidates = placed.join(rarest, ["size", "gram"]).withColumn("start", start).filter("start >= 1 AND start + n - 1 <= n_words")
    inside = F.filter("near", lambda x: (x["pos"] >= F.col("start")) & (x["pos"] < F.col("start") + F.size("grams")))
    return candidates.filter(F.transform(inside, lambda x: x["gram"]) == F.col("grams")).select("key", "start", "n", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items, for every input row.

    A window is ``window_words`` consecutive words of an item, or all words
    of a shorter item; an item without words has none.  Returns ``id_col``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``items`` (ids as sorted strings) of items with occurring
    windows, and ``contaminated`` (``n_hit`` > 0).  A null text has no words;
    rows that share an id are judged each by its own text.  An empty
    benchmark leaves all documents clean.
    """
    hits = settled(docs.sparkSession, "benchmark-hits", lambda: benchmark_hits(docs, benchmark, window_words, id_col, text_col))
    end = F.col("start") + F.col("n") - 1
    earlier = Window.partitionBy("key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), end - F.greatest(F.coalesce(F.max(end).over(earlier), F.lit(0)), F.col("start") - 1))
    summed = hits.select("key", "items", covered.alias("covered")).groupBy("key").agg(
        F.sum("covered").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    rows = docs.select(F.col(id_col), _row_key(id_col, text_col).alias("key"), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(summed, "key", "left").select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"), (n_hit > 0).alias("contaminated")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""

    def hit_rows() -> DataFrame:
        return benchmark_hits(docs, benchmark, window_words, id_col, text_col).select("key").distinct()

    return without(docs, _row_key(id_col, text_col), settled(docs.sparkSession, "contaminated", hit_rows))
