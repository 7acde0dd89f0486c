"""Streaming jobs over a folder where event-log files arrive.

Every job reads the folder as a stream with the declared event schema and
keeps its own checkpoint, so it can stop and resume without losing or
repeating a row.  Sessions are appended through Spark's file sink, which
commits each micro-batch exactly once; aggregates are Spark streaming
aggregations in update mode whose changed rows are upserted by batch id;
player profiles merge each batch's small aggregates with earlier ones;
de-duplication checks each batch against the written events of the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questline import schemas
from questline.functions import round_half_up
from questline.operators.keys import with_dense_key
from questline.operators.star import COMBO_KEYS, is_session, merge_combos, player_combos, profiles_from_combos, session_rows
from questline.session import streaming_session
from questline.streaming.keyed import UpsertLog

SESSION_COLUMNS = [
    "player_id", "game", "timestamp", "date", "hour", "day_of_week", "week", "month", "is_weekend", "platform",
    "region", "player_type", "duration_mins",
]
# Column by which the written events are partitioned.
_EVENT_DAY = "event_day"


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = streaming_session(spark).readStream.schema(schemas.PLAYER_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------- sessions


def start_fact_sessions(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append session rows with calendar parts to a date-partitioned Parquet table."""
    rows = session_rows(event_stream(spark, source_dir, max_files_per_trigger)).select(*SESSION_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(sink_dir)


def read_fact_sessions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed session rows (Spark's sink log hides uncommitted files)."""
    return spark.read.parquet(sink_dir).select(*SESSION_COLUMNS)


# -------------------------------------------------------------- aggregates


def _upserting(log: UpsertLog, then=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        log.upsert(batch_id, batch)
        if then is not None:
            then(batch, batch_id)

    return write


def start_hourly_pattern(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sessions and summed duration per hour, upserted as each batch changes them."""
    sessions = event_stream(spark, source_dir, max_files_per_trigger).filter(is_session())
    totals = sessions.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_mins").alias("sum_mins"),
        F.count("session_duration_mins").alias("n_mins"),
    )
    log = UpsertLog(spark, f"{output}/hourly", ("hour",))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upserting(log))
    return _trigger(writer, available_now).start()


def read_hourly_pattern(spark: SparkSession, output: str) -> DataFrame:
    rows = UpsertLog(spark, f"{output}/hourly", ("hour",)).read()
    return rows.select(
        "hour",
        F.col("sessions").cast("bigint").alias("sessions"),
        round_half_up(F.col("sum_mins") / F.col("n_mins"), 1).alias("avg_duration_mins"),
    ).orderBy("hour")


def start_daily_active(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per (date, player) session totals in streaming state; daily rows rebuilt for the dates a batch touches.

    Keeping state per (date, player) rather than per date keeps the distinct
    count exact without holding any day's player set in one place, and no
    watermark closes a day, so late sessions still count.
    """
    sessions = event_stream(spark, source_dir, max_files_per_trigger).filter(is_session())
    pairs = sessions.groupBy(F.to_date("timestamp").alias("date"), "player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_mins").alias("sum_mins"),
        F.count("session_duration_mins").alias("n_mins"),
    )
    pair_log = UpsertLog(spark, f"{output}/pairs", ("date", "player_id"), partition_by=("date",))
    daily_log = UpsertLog(spark, f"{output}/daily", ("date",))

    def rebuild_days(batch: DataFrame, batch_id: int) -> None:
        if daily_log.committed(batch_id):
            return
        # Days touched by one batch: a handful, bounded by the calendar, not by the rows.  They are read
        # from what was written, as using the batch again would aggregate it again.
        touched = [r["date"] for r in pair_log.batch(batch_id).select("date").distinct().collect()]
        current = pair_log.read(where=F.col("date").isin(touched))
        daily_log.upsert(batch_id, _daily_rows(current))

    writer = pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _upserting(pair_log, rebuild_days)
    )
    return _trigger(writer, available_now).start()


def _daily_rows(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("date").agg(
        F.count("player_id").cast("bigint").alias("dau"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("sum_mins").alias("sum_mins"),
        F.sum("n_mins").alias("n_mins"),
    )


def read_daily_active(spark: SparkSession, output: str) -> DataFrame:
    rows = UpsertLog(spark, f"{output}/daily", ("date",)).read()
    return rows.select(
        "date",
        "dau",
        "sessions",
        round_half_up(F.try_divide(F.col("sum_mins"), F.col("n_mins")), 1).alias("avg_duration_mins"),
        round_half_up(F.coalesce(F.col("sum_mins"), F.lit(0.0)) / 60.0, 1).alias("total_hrs"),
    ).orderBy("date")


# ---------------------------------------------------------- player profiles


def start_player_profiles(
    spark: SparkSession, source_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Lifetime player profiles; the players whom a batch changes are upserted by player_id.

    A batch is aggregated to a few rows per player (``player_combos``) and added to those of earlier batches; the
    profiles of its players are made from both.  So each event is aggregated once, and only small rows are kept.

    A player also gets a surrogate key with their first session.  Keys go on
    from the largest one given, in order of arrival, and are never changed.
    """
    landed = F.min(F.when(is_session(), F.col("received_at"))).alias("landed")
    combos = UpsertLog(
        spark, f"{output}/combos", tuple(COMBO_KEYS), merge=lambda rows: merge_combos(rows, F.min("landed").alias("landed"))
    )
    players = UpsertLog(spark, f"{output}/players", ("player_id",))
    keys = _player_keys(spark, output)

    def upsert_players(batch: DataFrame, batch_id: int) -> None:
        combos.upsert(batch_id, player_combos(batch, landed))
        new = combos.batch(batch_id)
        changed = new.select("player_id").distinct()
        players.upsert(batch_id, profiles_from_combos(combos.read_all().join(changed, "player_id", "left_semi")))
        if not keys.committed(batch_id):
            seen = new.filter("n > 0").groupBy("player_id").agg(F.min("landed").alias("first_landed"))
            keys.upsert(batch_id, _new_keys(seen, keys))

    events = event_stream(spark, source_dir, max_files_per_trigger)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert_players)
    return _trigger(writer, available_now).start()


def _player_keys(spark: SparkSession, output: str) -> UpsertLog:
    return UpsertLog(spark, f"{output}/player_keys", ("player_id",))


def _new_keys(seen: DataFrame, keys: UpsertLog) -> DataFrame:
    """Keys of the players of a batch that have none yet, after the largest one given."""
    given = 0
    try:
        known = keys.read_all()  # a key is written once
        seen = seen.join(known, "player_id", "left_anti")
        given = known.agg(F.max("player_key")).first()[0] or 0
    except FileNotFoundError:
        pass  # the first batch
    numbered = with_dense_key(seen, [F.col("first_landed").asc(), F.col("player_id").asc()], "player_key")
    return numbered.select("player_id", (F.col("player_key") + given).alias("player_key"))


def read_keyed_player_profiles(spark: SparkSession, output: str) -> DataFrame:
    """``read_player_profiles`` with each player's lasting ``player_key`` in front."""
    profiles = read_player_profiles(spark, output)
    return profiles.join(_player_keys(spark, output).read_all(), "player_id").select("player_key", *profiles.columns)


def read_player_profiles(spark: SparkSession, output: str) -> DataFrame:
    return UpsertLog(spark, f"{output}/players", ("player_id",)).read()


# ------------------------------------------------------------------- dedupe


def start_dedupe_events(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each event once, with its first arrival time.

    Per micro-batch: the earliest copy of each event in the batch (a grouped
    min, combined map-side), minus events already written (a null-safe
    anti-join on the ten identity columns).  Copies of an event share its
    timestamp, so only the event days of the batch are read back, however late
    a copy comes; events without a timestamp count as a day of their own.  The
    append is committed by batch id, so a replayed batch writes nothing.
    """
    log = UpsertLog(spark, sink_dir, tuple(schemas.EVENT_IDENTITY), partition_by=(_EVENT_DAY,))
    identity = schemas.EVENT_IDENTITY

    def append_new(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        firsts = batch.groupBy(*identity).agg(F.min("received_at").alias("received_at"))
        day = F.to_date("timestamp").alias(_EVENT_DAY)
        days = [r[_EVENT_DAY] for r in batch.select(day).distinct().collect()]  # calendar days, not rows
        if not days:
            return
        try:
            own_days = F.col(_EVENT_DAY).isin([d for d in days if d is not None])
            written = log.read_all(where=own_days | F.col(_EVENT_DAY).isNull() if None in days else own_days)
        except FileNotFoundError:
            written = None
        if written is not None:
            seen = written.select(*[F.col(c).alias(f"_seen_{c}") for c in identity])
            cond = [firsts[c].eqNullSafe(seen[f"_seen_{c}"]) for c in identity]
            firsts = firsts.join(seen, cond, "left_anti")
        columns = [f.name for f in schemas.PLAYER_EVENTS.fields]
        log.upsert(batch_id, firsts.select(*columns, day))

    events = event_stream(spark, source_dir, max_files_per_trigger)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_new)
    return _trigger(writer, available_now).start()


def read_dedupe_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    log = UpsertLog(spark, sink_dir, tuple(schemas.EVENT_IDENTITY), partition_by=(_EVENT_DAY,))
    return log.read_all().select(*[f.name for f in schemas.PLAYER_EVENTS.fields])
