"""Refreshing a written star schema with newly arrived events.

A full rebuild rereads the whole log.  Instead, the warehouse keeps the
first aggregation level of the player dimension: per player and reported
(title, platform, region, type), counts, sums, earliest and latest times,
purchase totals and the churn flag, all mergeable.  A refresh aggregates
only the new events to that level, merges them in (a grouped aggregate of
two aggregates, never of raw rows) and rebuilds the player dimension from
the merged table.  New sessions are appended to the fact
as a new part; existing surrogate keys never change, new players and
sessions get keys after the current maximum, in the same order a full
build uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import star
from questline.operators.keys import with_dense_key
from questline.operators.util import asc_last
from questline.plans.stages import STAR_TABLES
from questline.schemas import PLAYER_EVENTS
from questline.sources.store import TableStore

PARTIAL_TABLES = ["player_combos"]


def player_partials(events: DataFrame) -> dict[str, DataFrame]:
    """Mergeable per-(player, title, platform, region, type) aggregates of a slice of the log."""
    return {"player_combos": star.player_combos(events)}


def merge_partials(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Old and new combinations merged by key (sums, earliest and latest times, churn flag)."""
    return {"player_combos": star.merge_combos(old["player_combos"].unionByName(new["player_combos"]))}


def profiles_from_partials(parts: dict[str, DataFrame]) -> DataFrame:
    return star.profiles_from_combos(parts["player_combos"])


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.max(key)).first()[0] or 0)


def refresh_star(spark: SparkSession, warehouse_root: str, new_events: DataFrame, change_id: str | None = None) -> DataFrame:
    """Fold ``new_events`` into the star schema written under ``warehouse_root``.

    The warehouse must hold the partial tables (``seed_partials`` writes
    them after a full build).  All tables change at once at the end, so a
    refresh that stopped half-way has changed nothing and can be run again.
    With a ``change_id`` for the batch of events, a refresh that was already
    made isn't repeated.  Returns table_name and row_count of the tables.
    """
    wh = TableStore(spark, warehouse_root)
    if change_id is None or not wh.has_change(change_id):
        wh.commit(_refreshed(wh, new_events), change_id)
    return wh.counts(STAR_TABLES)


def _refreshed(wh: TableStore, new_events: DataFrame) -> list[dict]:
    """Staged new versions of all tables that ``new_events`` change."""
    old_parts = {name: wh.read(name) for name in PARTIAL_TABLES}
    parts = {name: wh.stage(name, df) for name, df in merge_partials(old_parts, player_partials(new_events)).items()}
    profiles = profiles_from_partials({name: wh.staged(version) for name, version in parts.items()})

    old_players = wh.read("dim_players")
    top = _max_key(old_players, "player_key")
    keys = old_players.select("player_id", "player_key")
    newcomers = with_dense_key(
        profiles.join(keys, "player_id", "left_anti").select("player_id"), [F.col("player_id").asc()], "_k"
    ).select("player_id", (F.col("_k") + F.lit(top)).alias("player_key"))
    all_keys = keys.unionByName(newcomers)
    players = wh.stage("dim_players", profiles.join(all_keys, "player_id").select(*star.DIM_PLAYERS_COLUMNS))

    games = wh.read("dim_games")
    fact = wh.read("fact_sessions")
    last = _max_key(fact, "session_key")
    order = [F.col("timestamp").asc_nulls_last(), F.col("player_id").asc_nulls_last()] + asc_last(
        *[f.name for f in PLAYER_EVENTS.fields if f.name not in ("timestamp", "player_id")]
    )
    sessions = with_dense_key(star.sessions_of(new_events), order, "_k").withColumn(
        "session_key", F.col("_k") + F.lit(last)
    )
    lookup_players = wh.staged(players).select("player_id", "player_key")
    lookup_games = games.filter(F.col("game_name").isNotNull()).select(F.col("game_name").alias("game"), "game_key")
    joined = sessions.join(lookup_players, "player_id", "left").join(lookup_games, "game", "left")
    calendar = star.calendar_parts(F.col("timestamp"))
    added = joined.select(
        "session_key", "player_key", "game_key", "timestamp", *[e.alias(n) for n, e in calendar.items()],
        "platform", "region", "player_type", F.col("session_duration_mins").alias("duration_mins"),
    ).select(*star.FACT_COLUMNS)
    facts = wh.stage("fact_sessions", added, ("date",), mode="append")
    dates = wh.stage("dim_date", star.dim_date(fact.select("date").unionByName(wh.staged(facts).select("date"))))
    return [*parts.values(), players, facts, dates]


def seed_partials(spark: SparkSession, warehouse_root: str, events: DataFrame) -> None:
    """Write the partial tables of a fully built warehouse, so later refreshes can merge into them."""
    wh = TableStore(spark, warehouse_root)
    for name, df in player_partials(events).items():
        wh.write(name, df)
