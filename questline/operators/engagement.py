"""Engagement aggregates over the session fact.

Each is one grouped aggregate with map-side partial aggregation; distinct
player counts are exact (Spark plans them as a two-level aggregate on
(group, player)) except in the ``approx_*`` variants, which use a
HyperLogLog++ sketch for logs too large to count exactly.  Averages and
hours are rounded to one decimal, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.functions import date_label, round_half_even, round_half_up
from questline.session import reliable_checkpoint

# Relative standard deviation of the distinct-count sketch; 5% is five of them.
SKETCH_RSD = 0.01


def _player(fact: DataFrame) -> str:
    """What tells players apart: the key of a written fact, or the id of rows straight from the log."""
    return "player_key" if "player_key" in fact.columns else "player_id"


def _avg1(col: str) -> F.Column:
    return round_half_up(F.avg(col), 1)


def _hours1(col: str) -> F.Column:
    return round_half_up(F.coalesce(F.sum(col), F.lit(0.0)) / 60.0, 1)


def daily_active(fact: DataFrame) -> DataFrame:
    """Per date with sessions: distinct players, sessions, mean length, hours played."""
    return (
        fact.groupBy("date")
        .agg(
            F.count_distinct(_player(fact)).cast("bigint").alias("dau"),
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            _avg1("duration_mins").alias("avg_duration_mins"),
            _hours1("duration_mins").alias("total_hrs"),
        )
        .orderBy("date")
    )


def _per_game(fact: DataFrame, players: F.Column) -> DataFrame:
    return (
        fact.filter(F.col("game_key").isNotNull())
        .groupBy("game_key")
        .agg(
            players.alias("_players"),
            F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
            _avg1("duration_mins").alias("avg_session_mins"),
            round_half_up(F.sum("duration_mins") / 60.0, 1).alias("total_hrs_played"),
        )
    )


def game_engagement(fact: DataFrame, games: DataFrame) -> DataFrame:
    """Per catalog game with sessions: players, sessions, mean length, hours; most players first.

    Sessions are aggregated per game_key before the join, so only one row
    per game meets the catalog.
    """
    per_game = _per_game(fact, F.count_distinct(_player(fact)).cast("bigint"))
    catalog = games.select("game_key", "game_name", "primary_genre", "rawg_rating")
    return (
        per_game.join(catalog, "game_key")
        .select(
            "game_name",
            "primary_genre",
            "rawg_rating",
            F.col("_players").alias("unique_players"),
            "total_sessions",
            "avg_session_mins",
            "total_hrs_played",
        )
        .orderBy(F.col("unique_players").desc(), F.col("game_name").asc())
    )


def approx_game_engagement(fact: DataFrame, games: DataFrame) -> DataFrame:
    """``game_engagement`` with a sketch estimate of distinct players per game."""
    per_game = _per_game(fact, F.approx_count_distinct(_player(fact), SKETCH_RSD).cast("double"))
    catalog = games.select("game_key", "game_name", "primary_genre", "rawg_rating")
    return (
        per_game.join(catalog, "game_key")
        .select(
            "game_name",
            "primary_genre",
            "rawg_rating",
            F.col("_players").alias("players_estimate"),
            "total_sessions",
            "avg_session_mins",
            "total_hrs_played",
        )
        .orderBy(F.col("players_estimate").desc(), F.col("game_name").asc())
    )


def player_type_stats(fact: DataFrame) -> DataFrame:
    """Per player_type (NULL its own row): players, mean length, sessions, sessions per player."""
    agg = fact.groupBy("player_type").agg(
        F.count_distinct(_player(fact)).cast("bigint").alias("players"),
        _avg1("duration_mins").alias("avg_session_mins"),
        F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
    )
    return agg.select(
        "player_type",
        "players",
        "avg_session_mins",
        "total_sessions",
        round_half_up(F.try_divide(F.col("total_sessions"), F.col("players")), 1).alias("sessions_per_player"),
    ).orderBy(F.col("avg_session_mins").desc_nulls_last(), F.col("player_type").asc_nulls_last())


def hourly_pattern(fact: DataFrame) -> DataFrame:
    """Per hour of day with sessions: sessions and mean length."""
    return (
        fact.groupBy("hour")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), _avg1("duration_mins").alias("avg_duration_mins"))
        .orderBy("hour")
    )


def regional_stats(fact: DataFrame) -> DataFrame:
    """Per region as written (NULL its own row): players, sessions, mean length; most players first."""
    return (
        fact.groupBy("region")
        .agg(
            F.count_distinct(_player(fact)).cast("bigint").alias("players"),
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            _avg1("duration_mins").alias("avg_session_mins"),
        )
        .orderBy(F.col("players").desc(), F.col("region").asc_nulls_last())
    )


def weekend_split(fact: DataFrame) -> DataFrame:
    """Weekend against weekday: sessions, mean length, distinct players."""
    return fact.groupBy("is_weekend").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        _avg1("duration_mins").alias("avg_duration_mins"),
        F.count_distinct(_player(fact)).cast("bigint").alias("unique_players"),
    )


def dau_trend(daily: DataFrame, window: int = 7, rounded: bool = True) -> DataFrame:
    """Daily active players with a rolling mean over this and up to ``window - 1`` earlier rows.

    The window counts rows, not calendar days.  It runs over the daily
    aggregate (one row per day), so its single partition stays small.
    """
    rows = Window.orderBy("date").rowsBetween(-(window - 1), 0)
    mean = F.avg("dau").over(rows)
    return daily.select(
        "date",
        "dau",
        (round_half_even(mean, 1) if rounded else mean).alias("dau_7d"),
        date_label(F.col("date")).alias("date_label"),
    ).orderBy("date")


def approx_daily_active(sessions: DataFrame) -> DataFrame:
    """Per date: exact sessions and a sketch estimate of distinct player_ids.

    ``sessions`` are session rows with ``date`` and ``player_id``; no key
    lookup is needed, so this scans the log once.
    """
    return (
        sessions.groupBy("date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            F.approx_count_distinct("player_id", SKETCH_RSD).cast("double").alias("dau_estimate"),
        )
        .orderBy("date")
    )


def active_players_cube(fact: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active players for every mix of region, platform and player type.

    A slice fixes none, some or all of the three; ``slice_by`` names the fixed
    ones.  Counts are exact without repeating a session for every day it counts
    towards: a player's active days are put in order, each adds the player on
    that day and takes them out 7 (or 30) days later unless the next active day
    comes first, and running totals by date give the players of each window.
    """
    sliced = ["region", "platform", "player_type"]
    days = fact.filter("date IS NOT NULL").groupBy("player_id", "date", *sliced).agg(F.count("*").alias("n"))
    # All rows of a player in one task, so that the eight slices of a row are counted where they are made and never
    # shuffled.  Each row becomes eight there, hence eight times the tasks.
    tasks = 8 * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = days.repartition(tasks, "player_id")
    fixed = [[c for i, c in enumerate(sliced) if mask >> i & 1] for mask in range(8)]
    slices = F.array(*[
        F.struct(F.lit(",".join(cs)).alias("slice_by"), *[(F.col(c) if c in cs else F.lit(None).cast("string")).alias(c) for c in sliced])
        for cs in fixed
    ])
    active = days.select("player_id", "date", "n", F.inline(slices)).groupBy("player_id", "date", "slice_by", *sliced).agg(F.sum("n").alias("sessions"))

    slice_key = ["slice_by", *sliced]
    following = F.lead("date").over(Window.partitionBy(*slice_key, "player_id").orderBy("date"))
    known = F.col("player_id").isNotNull().cast("int")
    measures = ["sessions", "dau", "wau", "mau", "seen"]

    def change(date: F.Column, **values: F.Column) -> F.Column:
        return F.struct(date.alias("date"), *[values.get(c, F.lit(0)).cast("bigint").alias(c) for c in measures])

    def leaves(days_later: int) -> F.Column:
        return F.least(F.date_add("date", days_later), "following")

    # "seen" counts players without an id too: a slice has rows while anyone has played in it for 30 days.
    changes = F.array(
        change(F.col("date"), sessions=F.col("sessions"), dau=known, wau=known, mau=known, seen=F.lit(1)),
        change(leaves(7), wau=-known),
        change(leaves(30), mau=-known, seen=F.lit(-1)),
    )
    changed = active.withColumn("following", following).select(*slice_key, F.inline(changes))
    by_day = reliable_checkpoint(changed.groupBy(*slice_key, "date").agg(*[F.sum(c).alias(c) for c in measures]))  # read twice

    last = fact.agg(F.max("date").alias("last"))  # one row
    calendar = by_day.groupBy(*slice_key).agg(F.min("date").alias("first")).join(F.broadcast(last))
    calendar = calendar.select(*slice_key, F.explode(F.sequence("first", "last")).alias("date"), *[F.lit(0).cast("bigint").alias(c) for c in measures])
    filled = by_day.unionByName(calendar).groupBy(*slice_key, "date").agg(*[F.sum(c).alias(c) for c in measures])
    so_far = Window.partitionBy(*slice_key).orderBy("date")  # one row per day
    totals = filled.select(*slice_key, "date", "sessions", "dau", *[F.sum(c).over(so_far).alias(c) for c in ("wau", "mau", "seen")])
    return (
        totals.join(F.broadcast(last), F.col("date") <= F.col("last"))
        .filter("seen > 0")
        .select("date", *slice_key, "sessions", "dau", "wau", "mau", (F.try_divide("dau", "mau") * 100.0).alias("stickiness_pct"))
        .orderBy("date", *slice_key)
    )
