"""Small hand-built event logs and catalogs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from questline import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def event(player="P1", kind="session_start", game="Alpha", platform="PC", region="Europe", ptype="casual",
          at="2026-03-02 10:00:00", duration=10.0, amount=None, churned=None, received=None):
    when = ts(at)
    duration = None if duration is None or kind != "session_start" else float(duration)
    return (player, kind, game, platform, region, ptype, when, duration,
            amount, (kind == "quit_game") if churned is None else churned, ts(received) if received else when)


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYER_EVENTS)


def game(game_id, name, genres="Action, RPG", released="2020-01-02", rating=4.5, metacritic=80, playtime=10,
         platforms="PC", esrb="Teen"):
    return (game_id, name.lower().replace(" ", "-") if name else None, name, released, rating, 100, metacritic,
            playtime, genres, platforms, esrb)


def metadata_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GAME_METADATA)


def store(app_id, name, price=9.99, pos=90, neg=10, p2w=5):
    return (app_id, name, "0 .. 0", p2w, 100, 1, 1, 1, 1, pos, neg, price)


def stats_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STORE_STATS)
