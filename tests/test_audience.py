"""Active players by slice, related games, the cleaned log and the median interval against plain Python."""

import datetime as dt
import itertools
import random
import statistics

from questline.operators import cleaning, engagement, related, resample
from questline.operators.star import session_rows
from tests.builders import event, events_df, game, metadata_df

SLICES = ["region", "platform", "player_type"]


def _log(seed, sessions=80):
    rng = random.Random(seed)
    rows = []
    for _ in range(sessions):
        at = dt.datetime(2026, 3, 2) + dt.timedelta(hours=rng.randrange(24 * 75) ** 2 // (24 * 75))
        rows.append(event(
            player=rng.choice([None, "P1", "P2", "P3", "P4"]), region=rng.choice([None, "Asia", "Europe"]),
            platform=rng.choice(["PC", "Console"]), ptype=rng.choice(["casual", "casual", None]), at=str(at),
        ))
    return rows + rows[:5] + [event(kind="purchase", at="2027-01-01 00:00:00", amount=1.0), (None, "session_start", *[None] * 9)]


def test_active_players_cube(spark):
    rows = _log(3)
    plays = [(r[0], r[6].date(), (r[4], r[3], r[5])) for r in rows if r[1] == "session_start" and r[6]]
    first, last = min(p[1] for p in plays), max(p[1] for p in plays)
    expected = {}
    for fixed in itertools.chain.from_iterable(itertools.combinations(range(3), n) for n in range(4)):
        for values in {tuple(p[2][i] for i in fixed) for p in plays}:
            inside = [p for p in plays if tuple(p[2][i] for i in fixed) == values]
            labels = [None] * 3
            for i, value in zip(fixed, values):
                labels[i] = value
            for date in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
                within = lambda days: [p for p in inside if date - dt.timedelta(days=days) < p[1] <= date]
                dau, wau, mau = (len({p[0] for p in within(days)} - {None}) for days in (1, 7, 30))
                if within(30):
                    share = dau / mau * 100 if mau else None
                    expected[(date, ",".join(SLICES[i] for i in fixed), *labels)] = (len(within(1)), dau, wau, mau, share)
    found = engagement.active_players_cube(session_rows(events_df(spark, rows))).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected
    assert len(found) == len(expected)


def test_related_games(spark, monkeypatch):
    monkeypatch.setattr(related, "GAMES_PER_PART", 3)  # so that the busiest player is split up
    rng = random.Random(5)
    names = [f"G{i}" for i in range(12)] + ["Émigré"]
    played = {("busy", n) for n in names} | {(f"P{rng.randrange(15)}", rng.choice(names)) for _ in range(50)}
    rows = [event(player=p, game=g) for p, g in sorted(played)] * 2 + [event(player=None), event(game="unlisted"), event(game=None)]
    of = {n: {p for p, g in played if g == n} for n in names}
    expected = []
    for a in names:
        scores = [(-len(of[a] & of[b]) / len(of[a] | of[b]), b) for b in names if b != a and of[a] & of[b]]
        expected += [(a, i + 1, b, len(of[a] & of[b]), -s) for i, (s, b) in enumerate(sorted(scores)[:4])]
    catalog = metadata_df(spark, [game(i, n) for i, n in enumerate([*names, "G1", "never played", None])])
    assert sorted(map(tuple, related.related_games(events_df(spark, rows), catalog, top_n=4).collect())) == sorted(expected)


def test_cleaned_log(spark):
    catalog = metadata_df(spark, [game(1, "Café Run"), game(2, "Twin"), game(3, "TWIN"), game(4, "alpha"), game(5, None)])
    rows = [
        event(game=" café RUN\n", region="europe ", at="2026-03-02 10:00:00", received="2026-03-03 00:00:00"),
        event(game="Café Run", region="Europe", at="2026-03-02 10:00:00", received="2026-03-02 11:00:00"),
        event(game="twin", region="Europe", platform="pc"), event(game="TWIN", platform="PC", region=None),
        event(game="alpha", ptype=None), event(game="unlisted "), event(game=None),
    ]
    cleaned = cleaning.clean_events(events_df(spark, rows), catalog)
    found = {(r.game, r.region, r.platform, r.player_type, str(r.received_at)) for r in cleaned.collect()}
    noon = "2026-03-02 10:00:00"
    assert found == {
        ("Café Run", "Europe", "PC", "casual", "2026-03-02 11:00:00"), ("twin", "Europe", "PC", "casual", noon),
        ("TWIN", None, "PC", "casual", noon), ("alpha", "Europe", "PC", None, noon),
        ("unlisted ", "Europe", "PC", "casual", noon), (None, "Europe", "PC", "casual", noon),
    }
    again = cleaning.clean_events(cleaned, catalog)
    assert sorted(map(str, again.collect())) == sorted(map(str, cleaned.collect()))


def _arm_rows(seed, players):
    rng = random.Random(seed)
    return [
        (f"{arm}{p}", arm, float(rng.randrange(5, 60) + (8 if arm == "treatment" else 0)))
        for arm in ("control", "treatment") for p in range(players) for _ in range(rng.randrange(1, 9) ** 2 // 4 + 1)
    ]


def test_median_interval_covers_plain_redraws(spark):
    """Of plain redraws, about 2.5% lie on each side of the interval, also with more players than one block."""
    for players in (7, 600):
        rows = _arm_rows(players, players)
        values = spark.createDataFrame(rows, "player_id string, group string, value double")
        row = resample.median_interval(values).first()
        assert row == resample.median_interval(values.repartition(5, "value")).first()
        sessions = {}
        for player, arm, value in rows:
            sessions.setdefault(arm, {}).setdefault(player, []).append(value)
        every = {arm: statistics.median(v for mins in of.values() for v in mins) for arm, of in sessions.items()}
        assert (row.control_median, row.treatment_median) == (every["control"], every["treatment"])
        assert row.median_diff == every["treatment"] - every["control"]
        rng = random.Random(1)

        def redrawn(arm):
            own = list(sessions[arm].values())
            return statistics.median(v for mins in rng.choices(own, k=len(own)) for v in mins)

        diffs = [redrawn("treatment") - redrawn("control") for _ in range(3000)]
        share = lambda test: sum(map(test, diffs)) / len(diffs)
        assert share(lambda d: d < row.ci_low) < 0.04 and share(lambda d: d <= row.ci_low) > 0.01
        assert share(lambda d: d > row.ci_high) < 0.04 and share(lambda d: d >= row.ci_high) > 0.01


def test_median_interval_without_an_arm(spark):
    values = spark.createDataFrame([("a", "control", 3.0), ("a", "control", 4.0)], "player_id string, group string, value double")
    assert tuple(resample.median_interval(values).first()) == ("session_duration_mins", 3.5, None, None, None, None)
    assert tuple(resample.median_interval(values.limit(0)).first()) == ("session_duration_mins", None, None, None, None, None)
