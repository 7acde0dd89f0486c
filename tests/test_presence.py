"""Retention, peak load and churn forecast against plain Python over small random logs."""

import datetime as dt
import random

import pytest

from questline.operators import forecast, presence
from tests.builders import event, events_df

MIDNIGHT = dt.datetime(2026, 3, 2)


def _random_log(seed, players=6, sessions=60, days=20):
    rng = random.Random(seed)
    rows = []
    for _ in range(sessions):
        at = MIDNIGHT + dt.timedelta(minutes=rng.randrange(days * 96) * 15)
        player = rng.choice([None, *(f"P{i}" for i in range(players))])
        rows.append(event(player=player, at=str(at), duration=rng.choice([None, 0, 15, 45, 60, 300, 2000])))
    return rows + rows[:5] + [event(kind="purchase", at="2026-07-01 00:00:00", amount=1.0)]


def _sessions(rows):
    return [(r[0], r[6], r[7]) for r in rows if r[1] == "session_start" and r[0] is not None]


@pytest.mark.parametrize("seed", [1, 2])
def test_peak_concurrency(spark, seed):
    rows = _random_log(seed)
    played = [(p, at, at + dt.timedelta(minutes=mins)) for p, at, mins in _sessions(rows) if mins]
    first, last = min(a for _, a, _ in played).date(), max(b for _, _, b in played).date()
    midnights = [dt.datetime.combine(first + dt.timedelta(days=i), dt.time()) for i in range((last - first).days + 1)]
    expected = {}
    for moment in sorted({*midnights, *(a for _, a, _ in played), *(b for _, _, b in played)}):
        n = len({p for p, a, b in played if a <= moment < b})
        if n > expected.get(moment.date(), (0,))[0]:
            expected[moment.date()] = (n, moment)
    found = presence.peak_concurrency(events_df(spark, rows)).collect()
    assert {r.date: (r.peak_players, r.peak_at) for r in found} == expected
    assert presence.peak_concurrency(events_df(spark, [])).count() == 0


def test_cohort_retention(spark):
    rows = _random_log(3, players=30, sessions=50, days=60)
    weeks = {}
    for player, at, _ in _sessions(rows):
        weeks.setdefault(player, set()).add(at.date() - dt.timedelta(days=at.weekday()))
    last, expected = max(max(w) for w in weeks.values()), {}
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for k in range((last - cohort).days // 7 + 1):
            active = sum(cohort + dt.timedelta(days=7 * k) in w for w in members)
            expected[cohort, k] = (len(members), active, active / len(members) * 100)
    found = presence.cohort_retention(events_df(spark, rows)).collect()
    assert {(r.cohort_week, r.week_number): (r.cohort_players, r.active_players, r.retention_pct) for r in found} == expected
    assert presence.cohort_retention(events_df(spark, [])).count() == 0


def test_churn_forecast(spark):
    """Players with one session quit about as often as they appear; those with many stay."""
    rows = [event(player="last", at="2026-04-20 12:00:00")]
    for i in range(60):
        loyal = i % 2 == 0
        for k in range(10 if loyal else 1):
            rows.append(event(player=f"P{i}", at=str(MIDNIGHT + dt.timedelta(days=k * 3, minutes=i))))
        if not loyal and i % 3 or i == 0:
            rows.append(event(player=f"P{i}", kind="quit_game", at="2026-04-10 10:00:00"))
    rows.append(event(player="P2", kind="quit_game", at="2026-04-01 10:00:00"))  # before the training period's end
    found = {r.player_id: r.churn_probability for r in forecast.churn_forecast(events_df(spark, rows)).collect()}
    quitters = {r[0] for r in rows if r[1] == "quit_game"}
    assert set(found) == {r[0] for r in rows} - quitters
    assert min(found["P3"], found["P9"]) > 0.5 > max(found["P4"], found["P6"])
    with pytest.raises(ValueError, match="one class"):
        forecast.churn_forecast(events_df(spark, [r for r in rows if r[1] != "quit_game"]))


def _monday(moment):
    return moment.date() - dt.timedelta(days=moment.weekday())


def test_revenue_by_cohort(spark):
    rows = _random_log(5, players=9, days=40)[:-1]
    rng = random.Random(6)
    for i in range(40):
        at = MIDNIGHT + dt.timedelta(days=rng.randrange(-10, 60), minutes=i)
        rows.append(event(kind="purchase", player=rng.choice(["P1", "P2", "P3", "P4", "P99", None]), at=str(at), amount=rng.choice([None, 0.1, 4.99])))
    cohort = {}
    for player, at, _ in _sessions(rows):
        cohort[player] = min(cohort.get(player, dt.date.max), _monday(at))
    last = max(_monday(at) for _, at, _ in _sessions(rows))
    spent = [(p, min(max(_monday(r[6]), cohort[p]), last), r[8]) for r in rows if r[1] == "purchase" and r[8] is not None and (p := r[0]) in cohort]
    expected = {}
    for first in set(cohort.values()):
        size = sum(c == first for c in cohort.values())
        for number in range((last - first).days // 7 + 1):
            week = first + dt.timedelta(days=7 * number)
            until = [(p, w, usd) for p, w, usd in spent if cohort[p] == first and w <= week]
            expected[first, number] = size, len({p for p, _, _ in until}), sum(usd for _, w, usd in until if w == week), sum(usd for *_, usd in until) / size
    found = presence.revenue_by_cohort(events_df(spark, rows + rows[-9:])).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def test_player_survival(spark):
    day = lambda n: f"2026-03-{n:02d} 12:00:00"
    joined = {"A": 2, "B": 2, "C": 4, "D": 5, "E": 9}
    rows = [event(player=p, at=day(n), ptype=None if p == "E" else "casual") for p, n in joined.items()]
    rows += [event(player="A", kind="quit_game", at=day(4)), event(player="A", kind="quit_game", at=day(7)), event(player="D", kind="quit_game", at=day(1)), event(player="Z", kind="quit_game", at=day(3))]
    rows += [event(player=None, kind="heartbeat", at=day(10))]
    found = {(r.player_type, r.day): (r.at_risk, r.quits, round(r.survival, 9)) for r in presence.player_survival(events_df(spark, rows + rows)).collect()}
    # Days: A 2 and D 0 until they quit; B 8, C 6 and E 1 until the log ends.
    casual = [(4, 1, 0.75), (3, 0, 0.75), (3, 1, 0.5), (2, 0, 0.5), (2, 0, 0.5), (2, 0, 0.5), (2, 0, 0.5), (1, 0, 0.5), (1, 0, 0.5)]
    assert found == {("casual", i): row for i, row in enumerate(casual)} | {(None, 0): (1, 0, 1.0), (None, 1): (1, 0, 1.0)}


def test_unusual_accounts(spark):
    rows = [event(player=f"P{p}", at=f"2026-03-{2 + d:02d} {10 + p % 5}:{m}0:00") for p in range(12) for d in range(2 + p % 3) for m in (0, 3)]
    rows += [event(player="bot", at=f"2026-03-{2 + h // 24:02d} {h % 24:02d}:15:00") for h in range(200)]
    found = presence.unusual_accounts(events_df(spark, rows + rows[:1])).collect()
    hours = sorted([2 + p % 3 for p in range(12)] + [168])
    low, high = hours[3], hours[9]  # ranks 0.25 * 12 and 0.75 * 12
    assert [(r.player_id, r.week_hours, r.hours_limit, r.sessions) for r in found] == [("bot", 168, high + 3.0 * (high - low), 200)]
    assert found[0].sessions_pct == pytest.approx(200 / (len(rows) + 1) * 100)
