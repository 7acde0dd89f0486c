"""Sketch-based results stay within their stated error of the exact ones."""

import numpy as np

from questline.operators import experiment
from questline.plans import jobs
from questline.plans.inputs import open_star


def test_daily_active_estimate_within_five_percent(spark, sf001):
    exact = {r["date"]: r for r in jobs.daily_active(spark, sf001).collect()}
    approx = jobs.approx_daily_active(spark, sf001).collect()
    assert {r["date"] for r in approx} == set(exact)
    for r in approx:
        assert r["sessions"] == exact[r["date"]]["sessions"]
        assert abs(r["dau_estimate"] - exact[r["date"]]["dau"]) <= 0.05 * exact[r["date"]]["dau"]


def test_game_estimate_within_five_percent(spark, sf001):
    exact = {r["game_name"]: r for r in jobs.game_engagement(spark, sf001).collect()}
    approx = jobs.approx_game_engagement(spark, sf001).collect()
    assert {r["game_name"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["game_name"]]
        for col in ("primary_genre", "rawg_rating", "total_sessions", "avg_session_mins", "total_hrs_played"):
            assert r[col] == e[col]
        assert abs(r["players_estimate"] - e["unique_players"]) <= 0.05 * e["unique_players"]


def test_approximate_median_rank_within_one_percent(spark, sf001):
    star = open_star(spark, sf001)
    values = experiment.arm_sessions(star.sessions, star.player_arms)
    approx = {r["group"]: r["median_approx"] for r in experiment.ab_groups(values, approximate=True).collect()}
    for group, pdf in values.toPandas().groupby("group"):
        sorted_values = np.sort(pdf["value"].to_numpy())
        n = len(sorted_values)
        lo = np.searchsorted(sorted_values, approx[group], side="left")
        hi = np.searchsorted(sorted_values, approx[group], side="right")
        middle = n / 2
        assert lo <= middle + 0.01 * n and hi >= middle - 0.01 * n
