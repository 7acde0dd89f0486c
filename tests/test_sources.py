import json
import os

from pyspark.sql import functions as F

from questline import schemas
from questline.operators import catalog, quality
from questline.sources import responses, tables
from tests.builders import event, events_df, game, metadata_df


def _responses(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], None) for r in rows], schemas.RESPONSES)


def test_metadata_bodies_are_kept_only_when_they_parse(spark):
    # Made-up fetch responses, including a deliberately cut-short body.
    body = json.dumps({"id": 7, "name": "Café", "rating": "3.5", "metacritic": "n/a", "genres": [{"name": "A"}, {"name": "B"}],
                       "platforms": [{"platform": {"name": "PC"}}], "esrb_rating": {"name": "Teen"}})
    rows = [("a", "A", 200, body), ("b", "B", 404, body), ("c", "C", 200, '{"id": 1'), ("d", "D", 200, "{}"),
            ("e", "E", 200, "<html>oops</html>"), ("f", "F", 200, None), ("g", "G", 200, "[1, 2]")]
    got = responses.parse_game_metadata(_responses(spark, rows)).collect()
    assert len(got) == 2
    full = [r for r in got if r["game_id"] == 7][0]
    assert (full["name"], full["rating"], full["metacritic"], full["genres"], full["platforms"], full["esrb_rating"]) == (
        "Café", 3.5, None, "A, B", "PC", "Teen")
    empty = [r for r in got if r["game_id"] is None][0]
    assert (empty["genres"], empty["platforms"], empty["name"]) == ("", "", None)


def test_store_bodies_get_defaults_and_dollar_prices(spark):
    rows = [("10", "Alpha", 200, json.dumps({"name": "Alpha!", "price": "1999", "positive": 5})),
            ("11", "Beta", 200, "{}"), ("12", "Gamma", 200, json.dumps({"price": "free", "negative": None}))]
    got = {r["app_id"]: r for r in responses.parse_store_stats(_responses(spark, rows)).collect()}
    assert got[10]["price_usd"] == 19.99 and got[10]["name"] == "Alpha!" and got[10]["positive_reviews"] == 5
    assert got[11]["name"] == "Beta" and got[11]["owners_estimate"] == "0 .. 0" and got[11]["price_usd"] == 0.0
    assert got[12]["price_usd"] == 0.0 and got[12]["negative_reviews"] == 0


def test_catalog_falls_back_when_missing_or_empty(spark, scratch):
    fallback = metadata_df(spark, [game(1, "Fallback")])
    missing = tables.read_game_metadata(spark, os.path.join(scratch, "nothing.parquet"), fallback)
    assert [r["name"] for r in missing.collect()] == ["Fallback"]
    empty_path = os.path.join(scratch, "empty.parquet")
    metadata_df(spark, []).write.parquet(empty_path)
    assert [r["name"] for r in tables.read_game_metadata(spark, empty_path, fallback).collect()] == ["Fallback"]
    full_path = os.path.join(scratch, "full.parquet")
    metadata_df(spark, [game(2, "Real"), game(2, "Real")]).write.parquet(full_path)
    assert [r["name"] for r in tables.read_game_metadata(spark, full_path, fallback).collect()] == ["Real", "Real"]


def test_event_reader_fails_on_missing_column(spark, scratch):
    path = os.path.join(scratch, "events.parquet")
    events_df(spark, [event()]).drop("event_type").write.parquet(path)
    try:
        tables.read_events(spark, path)
    except ValueError as exc:
        assert "event_type" in str(exc)
    else:
        raise AssertionError("missing column not reported")


def test_validation_and_dedupe(spark):
    rows = [event(), event(), event(received="2026-03-02 12:00:00"), event(kind="purchase", amount=None),
            event(player=None, kind="Session_Start"), event(kind="quit_game", churned=False)]
    events = events_df(spark, rows)
    counts = {r["rule"]: r["bad_rows"] for r in quality.rule_violations(events).collect()}
    assert counts == {"null_player_id": 1, "null_timestamp": 0, "unknown_event_type": 1, "session_without_duration": 0,
                      "purchase_without_amount": 1, "churn_flag_mismatch": 1}
    clean, quarantine = quality.split_events(events)
    assert clean.count() + quarantine.count() == len(rows)
    deduped = quality.dedupe_events(events).collect()
    assert len(deduped) == 4
    first = [r for r in deduped if r["event_type"] == "session_start" and r["player_id"] == "P1"][0]
    assert str(first["received_at"]) == "2026-03-02 10:00:00"


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    current = metadata_df(spark, [game(1, "Old"), game(2, "Keep"), game(None, None)])
    body_old = json.dumps({"id": 1, "name": "Older"})
    body_new = json.dumps({"id": 1, "name": "Newest"})
    resp = spark.createDataFrame(
        [("a", "A", 200, body_old, None), ("a", "A", 200, body_new, None)], schemas.RESPONSES
    ).withColumn("fetched_at", F.when(F.col("body") == body_new, F.lit("2026-06-02 00:00:00")).otherwise(
        F.lit("2026-06-01 00:00:00")).cast("timestamp_ntz"))
    merged = catalog.upsert_game_metadata(current, resp)
    names = sorted((r["game_id"] or 0, r["name"] or "") for r in merged.collect())
    assert names == [(0, ""), (1, "Newest"), (2, "Keep")]
    twice = catalog.upsert_game_metadata(merged, resp)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
