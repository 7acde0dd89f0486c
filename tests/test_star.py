import pytest
from pyspark.sql import functions as F

from questline.operators import engagement, star
from tests.builders import event, events_df, game, metadata_df, stats_df, store


def _star(spark, rows, games=None, stats=None):
    events = events_df(spark, rows)
    metadata = metadata_df(spark, games or [game(1, "Alpha"), game(2, "Beta")])
    store_rows = stats_df(spark, stats or [store(10, "alpha")])
    dg = star.dim_games(metadata, store_rows)
    dp = star.dim_players(events)
    return events, dg, dp, star.fact_sessions(events, dp, dg)


def test_rounding_differs_between_profile_and_daily_means(spark):
    rows = [event(duration=d, at=f"2026-03-02 1{i}:00:00") for i, d in enumerate([12, 12, 12, 13])]
    _, _, players, fact = _star(spark, rows)
    assert players.first()["avg_session_mins"] == 12.2  # halves to even
    assert engagement.daily_active(fact).first()["avg_duration_mins"] == 12.3  # halves away from zero


def test_session_keys_do_not_depend_on_partitioning(spark):
    rows = [event(player=f"P{i % 3}", at="2026-03-02 10:00:00", duration=float(i)) for i in range(12)]
    events = events_df(spark, rows)
    _, dg, dp, _ = _star(spark, rows)
    a = star.fact_sessions(events, dp, dg).select("session_key", "duration_mins").collect()
    b = star.fact_sessions(events.repartition(5).orderBy(F.rand(7)), dp, dg).select("session_key", "duration_mins").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["session_key"] for r in a) == list(range(1, 13))


def test_favorite_ties_go_to_lowest_and_first_region_is_earliest(spark):
    rows = [
        event(game="Beta", at="2026-03-02 10:00:00", region=None),
        event(game="Alpha", at="2026-03-02 11:00:00", region="Asia"),
        event(game="Alpha", at="2026-03-02 09:00:00", kind="purchase", amount=1.5),
    ]
    _, _, players, _ = _star(spark, rows)
    p = players.first()
    assert p["favorite_game"] == "Alpha" and p["region"] == "Asia"
    assert p["total_purchases"] == 1 and p["total_spent_usd"] == 1.5


def test_unmatched_titles_stay_in_the_fact_but_not_in_game_engagement(spark):
    rows = [event(game="Alpha"), event(game="ALPHA", at="2026-03-02 11:00:00"), event(game=None, at="2026-03-02 12:00:00")]
    events, games, _, fact = _star(spark, rows)
    assert fact.filter(F.col("game_key").isNull()).count() == 2
    assert engagement.daily_active(fact).first()["sessions"] == 3
    assert engagement.game_engagement(fact, games).first()["total_sessions"] == 1
    orphans = {r["game"]: r["near_match"] for r in star.orphan_games(events, games).collect()}
    assert orphans == {"ALPHA": True, None: False}


def test_players_without_sessions_are_not_in_the_player_dimension(spark):
    rows = [event(player="P1"), event(player="P2", kind="purchase", amount=3.0), event(player="P3", kind="quit_game")]
    _, _, players, _ = _star(spark, rows)
    assert [r["player_id"] for r in players.collect()] == ["P1"]


def test_store_names_join_after_cleaning_and_defaults_fill(spark):
    games = [game(1, "Alpha"), game(2, "Beta", genres=None, released="2021-02-30"), game(None, None, genres="")]
    stats = [store(10, "  ALPHA\t", price=19.994, pos=1_042_000, neg=56_000)]
    _, dg, _, _ = _star(spark, [event()], games=games, stats=stats)
    rows = {r["game_key"]: r for r in dg.collect()}
    assert rows[1]["price_usd"] == 19.99 and rows[1]["review_sentiment"] == 94.9 and rows[1]["primary_genre"] == "Action"
    assert rows[2]["genre"] == "Unknown" and rows[2]["released"] is None and rows[2]["review_sentiment"] == 0.0
    assert rows[2]["positive_reviews"] == 0 and rows[2]["esrb_rating"] == "Teen"
    assert rows[3]["game_name"] is None  # NULL game_id sorts last


def test_two_store_rows_with_one_cleaned_name_fail(spark):
    with pytest.raises(ValueError, match="cleaned name"):
        _star(spark, [event()], stats=[store(1, "Alpha"), store(2, "alpha ")])


def test_days_active_counts_whole_days_elapsed(spark):
    rows = [event(at="2026-03-02 23:00:00"), event(at="2026-03-03 01:00:00")]
    _, _, players, _ = _star(spark, rows)
    assert players.first()["days_active"] == 1


def test_calendar_keeps_gap_days_and_iso_weeks(spark):
    rows = [event(at="2025-12-28 10:00:00"), event(at="2025-12-31 10:00:00")]
    events, _, _, fact = _star(spark, rows)
    days = star.dim_date_from_events(events).orderBy("date").collect()
    assert len(days) == 4
    monday = days[1]
    assert (monday["day_of_week"], monday["year"], monday["week"], monday["quarter"], monday["month_name"]) == (
        "Monday", 2025, 1, 4, "December")
    trend = engagement.dau_trend(engagement.daily_active(fact)).collect()
    assert len(trend) == 2 and trend[0]["date_label"] == "Dec 28"


def test_rolling_mean_counts_rows(spark):
    daily = spark.createDataFrame(
        [(f"2026-03-{d:02d}", v) for d, v in zip(range(1, 9), [13, 7, 21, 27, 32, 40, 43, 49])], "date string, dau bigint"
    ).withColumn("date", F.to_date("date"))
    got = [r["dau_7d"] for r in engagement.dau_trend(daily).collect()]
    assert got == [13.0, 10.0, 13.7, 17.0, 20.0, 23.3, 26.1, 31.3]


def test_duplicate_game_names_fail_the_fact(spark):
    with pytest.raises(ValueError, match="game_name"):
        _star(spark, [event()], games=[game(1, "Alpha"), game(2, "Alpha")])


def test_aggregates_reconcile_with_the_fact(spark):
    rows = [event(player=f"P{i % 4}", region=["Asia", "europe", None][i % 3], ptype=[None, "casual"][i % 2],
                  at=f"2026-03-0{1 + i % 5} {10 + i % 9}:00:00", duration=float(i)) for i in range(30)]
    _, _, _, fact = _star(spark, rows)
    n = fact.count()
    for df, col in [(engagement.hourly_pattern(fact), "sessions"), (engagement.regional_stats(fact), "sessions"),
                    (engagement.weekend_split(fact), "sessions"), (engagement.player_type_stats(fact), "total_sessions")]:
        assert df.agg(F.sum(col)).first()[0] == n
