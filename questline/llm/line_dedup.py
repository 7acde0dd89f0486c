"""Removal of line passages that already stand elsewhere in the corpus.

Lines are wrapped into pieces of at most 16 words, and every three consecutive
pieces of a document form a window, so a long line fills windows by itself.
Windows that occur more than once anywhere are found by hash; all occurrences
but the first are removed, and where they overlap or touch, their pieces go as
one stretch.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.llm.frames import written

WINDOW_PIECES = 3
PIECE_WORDS = 16
# In scripts written without spaces, two characters count as a word.
WORD = r"(?:[^\s\u0E00-\u0EFF\u2E80-\x{10FFFF}]++|\S{1,2}+)"
PIECE = rf"(?:[^\S\n]*+{WORD}){{1,{PIECE_WORDS}}}+(?:[^\S\n]*+\n)?+|[^\S\n]*+\n"


def _pieces(text: Column) -> Column:
    """The text and a closing line break, cut at line ends and within long lines; nothing is left out."""
    return F.regexp_extract_all(F.concat(F.coalesce(text, F.lit("")), F.lit("\n")), F.lit(PIECE), F.lit(0))


def _window_hash(pieces: Column, i: Column) -> Column:
    """128 bits over the window's pieces, read forwards and backwards; null if all are blank."""
    ahead = [F.get(pieces, i + k) for k in range(WINDOW_PIECES)]
    blank = F.length(F.trim(F.concat(*ahead), F.lit(" \n"))) == 0
    return F.when(~blank, F.struct(F.xxhash64(*ahead).alias("forwards"), F.xxhash64(F.lit("back"), *reversed(ahead)).alias("backwards")))


def repeated_stretches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key`` of each document with a repeated window, and the ``stretches`` of pieces (from 0) to remove, in order."""
    pieces = F.col("pieces")
    starts = F.sequence(F.lit(0), F.greatest(F.size("pieces") - WINDOW_PIECES, F.lit(0)))
    hashes = F.when(F.size("pieces") >= WINDOW_PIECES, F.transform(starts, lambda i: _window_hash(pieces, i)))
    windows = written(
        docs.select(_row_key(id_col, text_col).alias("key"), _pieces(F.col(text_col)).alias("pieces"))
        .select("key", F.posexplode(hashes).alias("pos", "hash")).filter("hash IS NOT NULL"),
        "line-windows",
    )
    place = F.struct(F.col("key.id").isNull().alias("unnamed"), "key", "pos")
    first = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").select("hash", "first")
    later = windows.join(first, "hash").filter(place != F.col("first")).select("key", "pos").distinct()

    by_pos = Window.partitionBy("key").orderBy("pos")
    opens = F.coalesce((F.col("pos") > F.lag("pos").over(by_pos) + WINDOW_PIECES).cast("int"), F.lit(0))
    merged = (
        later.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(by_pos))
        .groupBy("key", "stretch").agg(F.min("pos").alias("first"), (F.max("pos") + WINDOW_PIECES - 1).alias("last"))
    )
    return merged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("stretches"))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The text of every document without passages repeated from elsewhere.

    Returns one row per input row: ``id_col``, ``text``, ``n_lines`` and
    ``n_removed``, the lines removed in whole or in part.  The first occurrence
    is the one with the smallest id, then the one nearest the top, so every
    removed piece still stands somewhere.  Where a passage goes from inside a
    line, a line break takes its place.  Windows of blank lines alone don't
    count, and texts of fewer than three pieces stay as they are.  A null text
    counts as empty.  Rows with the same id and text are one document and get
    the same result; a null id counts as the largest.
    """
    found = repeated_stretches(docs, id_col, text_col).withColumnRenamed("key", "found")
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"), _row_key(id_col, text_col).alias("key"))
    stretches, pieces, n = F.col("stretches"), F.col("pieces"), F.regexp_count("text", F.lit("\n")) + 1

    def between(i: Column) -> Column:
        """Text after the i-th stretch and before the next one."""
        low = F.coalesce(F.get(stretches, i - 1)["last"] + 1, F.lit(0))
        high = F.coalesce(F.get(stretches, i)["first"], F.size(pieces))
        return F.array_join(F.slice(pieces, low + 1, F.greatest(high - low, F.lit(0))), "")

    def whole_lines(part: Column, i: Column) -> Column:
        """Lines of the i-th kept part that have lost nothing."""
        before = F.get(pieces, F.get(stretches, i - 1)["last"])
        rest_of_line = ~F.coalesce(before, F.lit("\n")).endswith("\n") & part.contains("\n")
        return F.regexp_count(part, F.lit("\n")) - rest_of_line.cast("int")

    joined = (
        rows.join(found, F.col("key") == F.col("found"), "left")
        .withColumn("pieces", F.when(stretches.isNotNull(), _pieces(F.col("text"))))
        .withColumn("kept", F.transform(F.sequence(F.lit(0), F.size(stretches)), between))
    )
    closed = F.transform("kept", lambda part: F.when((part == "") | part.endswith("\n"), part).otherwise(F.concat(part, F.lit("\n"))))
    left = F.aggregate(F.transform("kept", whole_lines), F.lit(0), lambda total, lines: total + lines)
    return joined.select(
        id_col, F.when(stretches.isNull(), F.col("text")).otherwise(F.regexp_replace(F.array_join(closed, ""), r"\n\z", "")).alias("text"),
        n.alias("n_lines"), F.when(stretches.isNull(), F.lit(0)).otherwise(n - left).alias("n_removed"),
    )
