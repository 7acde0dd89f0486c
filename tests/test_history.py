"""Purchases with their sessions, and the catalog's history, against plain Python over small logs."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from questline.operators import catalog
from questline import schemas
from tests.builders import event, events_df, game, metadata_df, ts

START = dt.datetime(2026, 3, 2, 23, 50)


def _fetched(at, game_id, name, rating):
    # A made-up answer of the catalog service.
    body = json.dumps({"id": game_id, "slug": "g", "name": name, "rating": rating, "genres": [], "platforms": []})
    return ("g", "g", 200, body, ts(at))


def test_catalog_history(spark):
    flat = metadata_df(spark, [game(1, "Alpha"), game(1, "Alpha", rating=None), game(2, "Beta"), game(None, "Gamma")])
    responses = spark.createDataFrame(
        [
            _fetched("2026-03-10 00:00:00", 1, "Alpha", 3.0), _fetched("2026-03-10 00:00:00", 1, "Alpha", 2.0),
            _fetched("2026-03-12 00:00:00", 1, "Alpha", 2.0), _fetched("2026-03-14 00:00:00", 1, "Alpha II", 2.0), _fetched("2026-03-20 00:00:00", 3, "Beta", 1.0),
        ],
        schemas.RESPONSES,
    )
    days = [("Alpha", "03-09"), ("Alpha", "03-10"), ("Alpha", "03-13"), ("Alpha", "03-14"), ("Alpha II", "03-14"), ("Beta", "03-19"), ("Beta", "03-20"), ("Gamma", "03-20")]
    log = events_df(spark, [event(game=title, at=f"2026-{day} 00:00:00") for title, day in days] + [event(kind="purchase", amount=1.0)])
    history = catalog.catalog_history(log, flat, responses.unionByName(responses))
    found = {(r.game_id, r.name, r.rating, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.sessions) for r in history.collect()}
    assert found == {(1, "Alpha", 4.5, None, 10, 1), (1, "Alpha", 2.0, 10, 14, 2), (1, "Alpha II", 2.0, 14, None, 1), (2, "Beta", 4.5, None, None, 2), (3, "Beta", 1.0, 20, None, 1)}
    assert history.filter(F.col("valid_to").isNull()).groupBy("game_id").count().filter("count != 1").isEmpty()
