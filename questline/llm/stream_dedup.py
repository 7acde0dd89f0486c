"""Exact de-duplication of documents by a stateful stream.

Documents are first landed in the shared folder.  A stream reads the landed
files and keeps one state entry per content digest on disk (RocksDB), without
expiry: how many copies came, and identifier and locator (file and row) of
the copy to keep.  Rows whose digest has come more than once are then
compared byte by byte, so two texts that merely share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.frames import SLOTS, shared_dir, written

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each partition has a store of its own, and reserving file space ahead takes megabytes for each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """The text without ASCII white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _streaming_session(spark: SparkSession) -> SparkSession:
    """A session of its own, so that the caller's settings stay as they are."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    return session


def stream_groups(spark: SparkSession, landed_dir: str, schema, files_per_batch: int) -> DataFrame:
    """One row per digest of the landed files: ``digest``, ``group_size`` and the copy to ``keep``.

    Runs until all present files are read.  Counting and choosing are partial
    aggregates, so a text with very many copies reaches its state entry as
    one row per task.
    """
    session = _streaming_session(spark)
    rows = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landed_dir)
    order = F.struct(
        (-F.col("n_points")).alias("longest"), F.col("id").isNull().alias("unnamed"), "id",
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    state = rows.select("digest", order.alias("copy")).groupBy("digest").agg(F.count("*").alias("group_size"), F.min("copy").alias("keep"))
    updates = shared_dir(spark, "dedup-updates")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    query = (
        state.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
        .option("checkpointLocation", shared_dir(spark, "dedup-state")).start()
    )
    query.awaitTermination()
    # A digest's count grows with each update, so its largest row is its newest.
    seen = spark.read.schema(state.schema).parquet(f"{updates}/batch=*")
    newest = seen.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("last"))
    return newest.select("digest", "last.group_size", "last.keep")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256, files_per_batch: int = 100_000
) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc`` (all input columns as a struct),
    ``keep_id``, ``group_size``, ``kept`` and ``digest``.  Of equal texts the
    one with the most code points stays, then the smallest id; of repeated
    rows with one id exactly one stays.  Null and blank texts are equal to
    each other, and a null id counts as the largest.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    landed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
        F.length(text).alias("n_points"), digest(without_space(F.col(text_col))).alias("digest"),
    )
    landed_dir = shared_dir(spark, "dedup-documents")
    landed.write.option("compression", "zstd").parquet(landed_dir)
    groups = written(stream_groups(spark, landed_dir, landed.schema, files_per_batch), "dedup-groups")

    rows = spark.read.schema(landed.schema).parquet(landed_dir).select(
        "doc", "id", "n_points", "digest", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS))
    repeated = groups.filter("group_size > 1")
    slots = F.broadcast(repeated.select(slot.alias("slot")).distinct())
    alone = rows.withColumn("slot", slot).join(slots, "slot", "left_anti")
    suspects = rows.withColumn("slot", slot).join(slots, "slot", "left_semi")

    content = without_space(F.col(f"doc.{text_col}"))
    copy = F.struct((-F.col("n_points")).alias("longest"), F.col("id").isNull().alias("unnamed"), "id", "file", "row")
    contents = (
        suspects.join(repeated.select("digest"), "digest", "left_semi").groupBy("digest", content.alias("content"))
        .agg(F.count("*").alias("group_size"), F.min(copy).alias("keep"))
    )
    clashes = contents.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")
    single = _decided(suspects.join(groups, "digest"))
    clashes = written(clashes, "dedup-clashes")
    if not clashes.isEmpty():  # different texts under one digest: group those by the texts themselves
        clashing = suspects.join(clashes, "digest", "left_semi").withColumn("content", content)
        single = _decided(suspects.join(clashes, "digest", "left_anti").join(groups, "digest")).unionByName(
            _decided(clashing.join(contents, ["digest", "content"]))
        )
    return alone.select("doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest").unionByName(single)


def _decided(joined: DataFrame) -> DataFrame:
    stays = (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))
    return joined.select("doc", F.col("keep.id").alias("keep_id"), "group_size", stays.alias("kept"), "digest")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return exact_duplicates(docs, id_col, text_col).filter("kept").select("doc.*")
