"""Nearest catalog titles against edit distances between all pairs."""

import random

from questline.operators import titles
from tests.builders import event, events_df


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    rng = random.Random(5)

    def word(low, high):
        return "".join(rng.choices("abé ", k=rng.randint(low, high))).strip()

    names = {"", "a", "abab", *(word(3, 16) for _ in range(60))}
    spoilt = {"".join(c for c in n + word(0, 2) if rng.random() > 0.1) for n in names}
    unknown = {"", "x", "zzzzzzzz", *spoilt, *(word(0, 20) for _ in range(60))} - names
    unknown |= {n.upper() + " " for n in list(names)[:5]}
    rows = [event(player="P1", game=t) for t in [None, *unknown, *names, *unknown]]
    games = spark.createDataFrame([(n,) for n in [None, *names, *names]], "game_name string")
    expected = {None: (1, None, None)}
    for title in unknown:
        folded = title.lower().strip()
        near = [(_edits(folded, n), n) for n in names]
        edits, name = min(((d, n) for d, n in near if d <= min(3, len(n) // 4)), default=(None, None))
        expected[title] = (2, name, edits)
    found = titles.nearest_titles(events_df(spark, rows), games).collect()
    assert {r.game: (r.sessions, r.game_name, r.edits) for r in found} == expected
    assert len(found) == len(expected)
    assert sum(r.edits is not None and r.edits > 0 for r in found) > 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "game_name string")
    assert titles.nearest_titles(events_df(spark, []), none).count() == 0
    found = titles.nearest_titles(events_df(spark, [event(game="Moss")]), none).collect()
    assert [(r.game, r.game_name) for r in found] == [("Moss", None)]
