"""Star-schema builders: dim_games, dim_players, fact_sessions and dim_date.

The player dimension is a two-level aggregate over the event log with
conditional aggregates (sessions, purchases and quits in the same pass);
the first level is a hash aggregate over the whole log.  The session fact
looks players up by id (a shuffle join that AQE splits when one player is
hot) and games by exact title, and is then numbered in order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.functions import calendar_parts, clean_name, primary_genre, round_half_even, round_half_up
from questline.functions.text import nfc_fold
from questline.operators.keys import with_dense_key
from questline.operators.util import asc_last, small_lookup, unique_lookup
from questline.session import reliable_checkpoint

SESSION_START = "session_start"
PURCHASE = "purchase"
QUIT = "quit_game"


def is_session(events_col: str = "event_type") -> Column:
    """Rows that start a session; the row carries the whole session's duration."""
    return F.col(events_col) == F.lit(SESSION_START)


def sessions_of(events: DataFrame) -> DataFrame:
    return events.filter(is_session())


# ---------------------------------------------------------------- dim_games

DIM_GAMES_COLUMNS = [
    "game_key", "game_name", "genre", "platform_tags", "esrb_rating", "rawg_rating", "metacritic_score",
    "avg_playtime_hrs", "price_usd", "positive_reviews", "negative_reviews", "players_2weeks", "released",
    "review_sentiment", "primary_genre",
]


def _unknown_if_blank(col: str) -> Column:
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("Unknown")).otherwise(F.col(col))


def dim_games(metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per catalog row, enriched with the store row of the same cleaned name.

    Names join after lower-casing and stripping edge white space; NULL names
    match nothing.  Two store rows with one cleaned name would multiply
    games, so that fails the job.  Keys run 1..N by game_id, NULLs last.
    """
    store = stats.select(
        clean_name(F.col("name")).alias("_name_key"),
        F.col("price_usd").alias("_price"),
        F.col("positive_reviews").alias("_pos"),
        F.col("negative_reviews").alias("_neg"),
        F.col("players_2weeks").alias("_p2w"),
    ).filter(F.col("_name_key").isNotNull())
    lookup = unique_lookup(store, "_name_key", "two store rows share a cleaned name")
    games = metadata.withColumn("_name_key", clean_name(F.col("name")))
    joined = games.join(lookup, "_name_key", "left")
    pos = F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint")
    neg = F.coalesce(F.col("_neg"), F.lit(0)).cast("bigint")
    released_ok = F.col("released").rlike(r"^\d{4}-\d{2}-\d{2}$")
    genre = _unknown_if_blank("genres")
    shaped = joined.select(
        *[F.col(c) for c in metadata.columns],
        F.col("name").alias("game_name"),
        genre.alias("genre"),
        _unknown_if_blank("platforms").alias("platform_tags"),
        F.coalesce(F.col("esrb_rating"), F.lit("Not Rated")).alias("_esrb"),
        round_half_even(F.coalesce(F.col("rating"), F.lit(0.0)), 2).alias("rawg_rating"),
        F.coalesce(F.col("metacritic"), F.lit(0)).cast("bigint").alias("metacritic_score"),
        F.coalesce(F.col("playtime_avg_hrs"), F.lit(0)).cast("bigint").alias("avg_playtime_hrs"),
        round_half_even(F.coalesce(F.col("_price"), F.lit(0.0)), 2).alias("price_usd"),
        pos.alias("positive_reviews"),
        neg.alias("negative_reviews"),
        F.coalesce(F.col("_p2w"), F.lit(0)).cast("bigint").alias("players_2weeks"),
        F.when(released_ok, F.try_to_date(F.col("released"), "yyyy-MM-dd")).alias("_released"),
        F.when(pos + neg > 0, round_half_even(pos / (pos + neg) * 100.0, 1))
        .otherwise(F.lit(0.0))
        .alias("review_sentiment"),
        primary_genre(genre).alias("primary_genre"),
    )
    order = asc_last("game_id", *[c for c in metadata.columns if c != "game_id"])
    keyed = with_dense_key(shaped, order, "game_key")
    return keyed.select(
        *[
            F.col(c)
            if c not in ("esrb_rating", "released")
            else F.col("_esrb" if c == "esrb_rating" else "_released").alias(c)
            for c in DIM_GAMES_COLUMNS
        ]
    )


# -------------------------------------------------------------- dim_players

DIM_PLAYERS_COLUMNS = [
    "player_key", "player_id", "total_sessions", "total_playtime_mins", "avg_session_mins", "first_seen",
    "last_seen", "favorite_game", "favorite_platform", "region", "player_type", "total_purchases",
    "total_spent_usd", "is_churned", "total_playtime_hrs", "days_active",
]

# Money is summed as a decimal so the total does not depend on row order.
_MONEY = "decimal(38,12)"


COMBO_KEYS = ["player_id", "game", "platform", "region", "player_type"]


def player_combos(events: DataFrame, *more: Column) -> DataFrame:
    """First aggregation level: per player and reported (title, platform, region, type), with ``more`` aggregates if asked.

    Numeric buffers only, so it runs as a hash aggregate with map-side
    combining; even a hot player collapses to a few rows per task.  The
    buffers merge by sum, min, max and or, so combos of different slices of
    the log can be combined again with ``merge_combos``.
    """
    session = is_session()
    duration = F.when(session, F.col("session_duration_mins"))
    purchase = F.col("event_type") == PURCHASE
    return (
        events.filter(F.col("player_id").isNotNull())
        .groupBy(*COMBO_KEYS)
        .agg(
            F.count_if(session).alias("n"),
            F.sum(duration).alias("sum_mins"),
            F.count(duration).alias("n_mins"),
            F.min(F.when(session, F.col("timestamp"))).alias("lo"),
            F.max(F.when(session, F.col("timestamp"))).alias("hi"),
            F.count_if(purchase).alias("purchases"),
            F.sum(F.when(purchase, F.col("amount_usd").cast(_MONEY))).alias("spent"),
            F.bool_or(F.col("event_type") == QUIT).alias("quit"),
            *more,
        )
    )


def merge_combos(combos: DataFrame, *more: Column) -> DataFrame:
    """Combine combo rows of the same key (for example, from several slices of the log)."""
    return combos.groupBy(*COMBO_KEYS).agg(
        F.sum("n").alias("n"),
        F.sum("sum_mins").alias("sum_mins"),
        F.sum("n_mins").alias("n_mins"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("purchases").alias("purchases"),
        F.sum("spent").alias("spent"),
        F.bool_or("quit").alias("quit"),
        *more,
    )


def profiles_from_combos(combos: DataFrame) -> DataFrame:
    """Second aggregation level: the lifetime profile of every player with a session.

    A player's rows come together in one shuffle.  There the sessions of each title and platform are summed beside
    the rows, and one aggregate picks totals, favourites (most sessions, ties to the lowest value) and first values
    (at the earliest session, ties likewise).  Rows of the same key needn't be merged before.  No per-player list is
    ever collected.
    """

    def sessions_by(field: str) -> Column:
        return F.sum("n").over(Window.partitionBy("player_id", field))

    def least(rank: Column, field: str) -> Column:
        known = F.col(field).isNotNull() & (F.col("n") > 0)
        return F.min(F.when(known, F.struct(rank.alias("k"), F.col(field).alias("v"))))["v"].alias(f"_{field}")

    rows = combos.repartition("player_id")
    rows = rows.withColumn("_of_game", sessions_by("game")).withColumn("_of_platform", sessions_by("platform"))
    profile = rows.groupBy("player_id").agg(
        F.sum("n").alias("total_sessions"),
        F.sum("sum_mins").alias("_play_sum"),
        F.sum("n_mins").alias("_play_n"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.sum("purchases").alias("total_purchases"),
        F.sum("spent").alias("_spent"),
        F.bool_or("quit").alias("is_churned"),
        least(-F.col("_of_game"), "game"),
        least(-F.col("_of_platform"), "platform"),
        least(F.col("lo"), "region"),
        least(F.col("lo"), "player_type"),
    ).filter(F.col("total_sessions") > 0)
    play = F.coalesce(F.col("_play_sum"), F.lit(0.0)).cast("double")
    return profile.select(
        "player_id",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        play.alias("total_playtime_mins"),
        round_half_even(F.try_divide(F.col("_play_sum"), F.col("_play_n")), 1).alias("avg_session_mins"),
        "first_seen",
        "last_seen",
        F.col("_game").alias("favorite_game"),
        F.col("_platform").alias("favorite_platform"),
        F.col("_region").alias("region"),
        F.col("_player_type").alias("player_type"),
        F.col("total_purchases").cast("bigint").alias("total_purchases"),
        F.bround(F.coalesce(F.col("_spent"), F.lit(0).cast(_MONEY)), 2).cast("double").alias("total_spent_usd"),
        F.coalesce(F.col("is_churned"), F.lit(False)).alias("is_churned"),
        round_half_even(play / 60.0, 1).alias("total_playtime_hrs"),
        (F.expr("timestampdiff(DAY, first_seen, last_seen)") + F.lit(1)).cast("bigint").alias("days_active"),
    )


def player_profiles(events: DataFrame) -> DataFrame:
    """Lifetime profile per non-null player_id with a session, without the surrogate key.

    Two aggregation levels (``player_combos`` then ``profiles_from_combos``).
    The first is a hash aggregate over the whole log; its few rows per player
    are kept in the checkpoint folder, so the log is scanned once.
    """
    return profiles_from_combos(reliable_checkpoint(player_combos(events)))


def dim_players(events: DataFrame) -> DataFrame:
    """Player dimension: ``player_profiles`` keyed 1..N by player_id."""
    keyed = with_dense_key(player_profiles(events), [F.col("player_id").asc()], "player_key")
    return keyed.select(*DIM_PLAYERS_COLUMNS)


def player_keys(events: DataFrame) -> DataFrame:
    """``player_id`` and ``player_key`` as in ``dim_players``, without building the profiles."""
    ids = sessions_of(events).filter(F.col("player_id").isNotNull()).select("player_id").distinct()
    return with_dense_key(ids, [F.col("player_id").asc()], "player_key")


# ----------------------------------------------------------- fact_sessions

FACT_COLUMNS = [
    "session_key", "player_key", "game_key", "timestamp", "date", "hour", "day_of_week", "week", "month",
    "is_weekend", "platform", "region", "player_type", "duration_mins",
]
# What the fact takes from the log besides time and player, in the log's order.
_FACT_INPUTS = ["game", "platform", "region", "player_type", "session_duration_mins"]


def session_rows(events: DataFrame) -> DataFrame:
    """Session rows with calendar parts, before any key lookup."""
    parts = calendar_parts(F.col("timestamp"))
    return sessions_of(events).select(
        "player_id",
        "game",
        "timestamp",
        *[expr.alias(name) for name, expr in parts.items()],
        "platform",
        "region",
        "player_type",
        F.col("session_duration_mins").alias("duration_mins"),
    )


def fact_sessions(
    events: DataFrame, players: DataFrame | None, games: DataFrame | None, with_session_key: bool = True
) -> DataFrame:
    """One row per session start with player, game and session keys.

    session_key runs 1..N by timestamp, then player_id (NULLs last), then the
    other input columns, so identical rows are the only ties.  Players are
    looked up by id and games by exact title; misses stay NULL and no
    session is dropped.  ``with_session_key=False`` skips the numbering,
    ``games=None`` the title lookup and its column, and ``players=None``
    leaves player_id in place of its key, for aggregates that need no more.
    """
    lookup_games = None
    if games is not None:
        lookup_games = unique_lookup(
            games.filter(F.col("game_name").isNotNull()).select(F.col("game_name").alias("game"), "game_key"),
            "game",
            "two dim_games rows share a game_name",
        )
    sessions = sessions_of(events).select("timestamp", "player_id", *_FACT_INPUTS)
    joined = sessions if players is None else sessions.join(players.select("player_id", "player_key"), "player_id", "left")
    if lookup_games is not None:
        joined = joined.join(small_lookup(lookup_games) if with_session_key else lookup_games, "game", "left")
    if with_session_key:
        # Numbered last, so that the fact leaves here in order of time and needs no further shuffle to be written by
        # date.  Sessions that differ only in columns the fact lacks are the same to it, so those take no part.
        player = ["player_id"]
        if players is not None:  # keys are in order of the ids, which are needed only where there is no key
            joined = joined.withColumn("player_id", F.when(F.col("player_key").isNull(), F.col("player_id")))
            player = ["player_key", "player_id"]
        joined = with_dense_key(joined, asc_last("timestamp", *player, *_FACT_INPUTS), "session_key")
    else:
        joined = joined.withColumn("session_key", F.lit(None).cast("bigint"))
    parts = calendar_parts(F.col("timestamp"))
    return joined.select(
        "session_key",
        "player_id" if players is None else "player_key",
        *(["game_key"] if lookup_games is not None else []),
        "timestamp",
        *[expr.alias(name) for name, expr in parts.items()],
        "platform",
        "region",
        "player_type",
        F.col("session_duration_mins").alias("duration_mins"),
    )


# ------------------------------------------------------------------ dim_date

DIM_DATE_COLUMNS = ["date", "year", "month", "month_name", "week", "day_of_week", "is_weekend", "quarter"]


def dim_date(session_dates: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last session date, gaps included.

    ``session_dates`` needs a ``date`` column (the fact, or session rows).
    The bounds are one global aggregate; the days come from ``sequence``.
    """
    bounds = session_dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").cast("int").alias("week"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        F.quarter("date").cast("int").alias("quarter"),
    )


def dim_date_from_events(events: DataFrame) -> DataFrame:
    return dim_date(sessions_of(events).select(F.to_date("timestamp").alias("date")))


# ------------------------------------------------------------------- checks


def warehouse_check(fact: DataFrame) -> DataFrame:
    """One row summarising a session fact: sessions, hours, players, games."""
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        round_half_up(F.coalesce(F.sum("duration_mins"), F.lit(0.0)) / 60.0, 1).alias("total_hrs"),
        F.count_distinct("player_key" if "player_key" in fact.columns else "player_id").cast("bigint").alias("players"),
        F.count_distinct("game_key").cast("bigint").alias("games"),
    )


def orphan_games(events: DataFrame, games: DataFrame) -> DataFrame:
    """Session titles that match no catalog game_name exactly.

    Per title: sessions, distinct players and whether a folded name (lower
    case, stripped, Unicode NFC) would match.  The folding runs on the
    distinct orphan titles and catalog names only.
    """
    names = games.filter(F.col("game_name").isNotNull()).select(F.col("game_name").alias("game")).distinct()
    orphans = (
        sessions_of(events)
        .join(names, "game", "left_anti")
        .groupBy("game")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            F.count_distinct("player_id").cast("bigint").alias("players"),
        )
    )
    folded_names = names.select(nfc_fold(F.col("game")).alias("_fold")).distinct()
    with_fold = orphans.withColumn("_fold", nfc_fold(F.col("game")))
    matched = with_fold.join(folded_names.withColumn("_hit", F.lit(True)), "_fold", "left")
    return matched.select(
        "game",
        "sessions",
        "players",
        (F.col("game").isNotNull() & F.coalesce(F.col("_hit"), F.lit(False))).alias("near_match"),
    )
