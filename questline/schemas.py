"""Declared schemas of the input tables.  Inputs are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PLAYER_EVENTS = _schema(
    ("player_id", StringType()),
    ("event_type", StringType()),
    ("game", StringType()),
    ("platform", StringType()),
    ("region", StringType()),
    ("player_type", StringType()),
    ("timestamp", TimestampNTZType()),
    ("session_duration_mins", DoubleType()),
    ("amount_usd", DoubleType()),
    ("is_churned", BooleanType()),
    ("received_at", TimestampNTZType()),
)

# A log without any of its columns is refused.
PLAYER_EVENTS_REQUIRED = [f.name for f in PLAYER_EVENTS.fields]

GAME_METADATA = _schema(
    ("game_id", LongType()),
    ("slug", StringType()),
    ("name", StringType()),
    ("released", StringType()),
    ("rating", DoubleType()),
    ("ratings_count", LongType()),
    ("metacritic", LongType()),
    ("playtime_avg_hrs", LongType()),
    ("genres", StringType()),
    ("platforms", StringType()),
    ("esrb_rating", StringType()),
)

STORE_STATS = _schema(
    ("app_id", LongType()),
    ("name", StringType()),
    ("owners_estimate", StringType()),
    ("players_2weeks", LongType()),
    ("players_forever", LongType()),
    ("average_2weeks_mins", LongType()),
    ("median_2weeks_mins", LongType()),
    ("average_forever_mins", LongType()),
    ("median_forever_mins", LongType()),
    ("positive_reviews", LongType()),
    ("negative_reviews", LongType()),
    ("price_usd", DoubleType()),
)

RESPONSES = _schema(
    ("request_id", StringType()),
    ("request_name", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# The ten columns that identify one event; received_at only says when a copy landed.
EVENT_IDENTITY = [f.name for f in PLAYER_EVENTS.fields if f.name != "received_at"]

# Event types the client declares.
EVENT_TYPES = ["session_start", "purchase", "achievement", "quit_game", "session_end"]

INPUT_TABLES = {
    "player_events": PLAYER_EVENTS,
    "game_metadata": GAME_METADATA,
    "store_stats": STORE_STATS,
    "metadata_responses": RESPONSES,
    "store_responses": RESPONSES,
}
