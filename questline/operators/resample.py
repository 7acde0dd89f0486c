"""Confidence interval for the difference in medians between two arms, by redrawing whole players.

A redraw takes as many players from an arm as it has, with replacement, and a
player brings all their sessions each time.  How often each player is drawn is
settled block by block: the draws of an arm are halved again and again between
the two halves of its players, by binomial draws seeded with the half's place,
until one block is left.  So any task can work out the draws of any block by
itself, all tasks agree, and each redraw has exactly the right size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.experiment import CONTROL, TREATMENT
from questline.operators.keys import with_dense_key

REDRAWS = 2000
BLOCK = 256  # players whose draws are worked out together
MAX_VALUES = 4096  # values a task sums up before it hands them on


def _block_draws(seed: int, arm: int, players: int, block: int, redraws: int) -> np.ndarray:
    """How often each player of a block is drawn: one row per player, one column per redraw.

    Column 0 is the log itself, with every player once.
    """
    low, high = 0, -(-players // BLOCK)
    draws = np.full(redraws, players)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) * BLOCK / (min(high * BLOCK, players) - low * BLOCK)
        left = np.random.default_rng([seed, arm, low, high]).binomial(draws, share)
        if block < middle:
            draws, high = left, middle
        else:
            draws, low = draws - left, middle
    size = min(BLOCK, players - block * BLOCK)
    drawn = np.random.default_rng([seed, arm, block]).multinomial(draws, np.full(size, 1 / size))
    return np.vstack([np.ones(size), drawn]).T


def _redrawn_counts(rows: DataFrame, players: dict[str, int], redraws: int, seed: int) -> DataFrame:
    """Sessions of each value in each redraw, as one array per arm and value, partly summed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str, float], np.ndarray] = {}

        def summed() -> pd.DataFrame:
            return pd.DataFrame([(*key, total.astype("int64")) for key, total in totals.items()], columns=["group", "value", "counts"])

        for batch in batches:
            for (group, block), part in batch.groupby(["group", "block"]):
                draws = _block_draws(seed, [CONTROL, TREATMENT].index(group), players[group], block, redraws)
                found, row = np.unique(part["value"].to_numpy(), return_inverse=True)
                sessions = np.zeros((len(found), len(draws)))
                sessions[row, part["place"]] = part["n"]  # one row of the batch per player and value
                for value, drawn in zip(found.tolist(), sessions @ draws):
                    totals[group, value] = totals.get((group, value), 0) + drawn
                if len(totals) > MAX_VALUES:
                    yield summed()
                    totals.clear()
        if totals:
            yield summed()

    placed = rows.repartition("group", "block").sortWithinPartitions("group", "block")
    return placed.mapInPandas(count, "group string, value double, counts array<bigint>")


def median_interval(
    values: DataFrame, metric: str = "session_duration_mins", redraws: int = REDRAWS, seed: int = 42
) -> DataFrame:
    """Medians of both arms, their difference, and its 95% interval over redraws of players.

    ``values`` holds a player column, ``group`` and ``value``.  Sessions are
    counted per player and value first, so a player with very many of them takes
    little room.  The row is the same for the same sessions and seed, however
    they are ordered or split.  If an arm has no sessions, its median, the
    difference and both limits are NULL.
    """
    player = next(c for c in values.columns if c not in ("group", "value"))
    counted = values.groupBy("group", player, F.col("value").cast("double").alias("value")).agg(F.count("*").alias("n"))
    people = with_dense_key(counted.select("group", player).distinct(), [F.col("group").asc(), F.col(player).asc()], "rank")
    arms = {r["group"]: (r["first"], r["players"]) for r in people.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("players")).collect()}
    first = F.when(F.col("group") == CONTROL, arms.get(CONTROL, (0, 0))[0]).otherwise(arms.get(TREATMENT, (0, 0))[0])
    number = F.col("rank") - first
    rows = counted.join(people, ["group", player]).select(
        "group", F.floor(number / BLOCK).alias("block"), (number % BLOCK).alias("place"), "value", "n"
    )
    counts = _redrawn_counts(rows, {g: n for g, (_, n) in arms.items()}, redraws, seed)

    per_value = counts.select("group", "value", F.posexplode("counts").alias("redraw", "n"))
    per_value = per_value.groupBy("group", "redraw", "value").agg(F.sum("n").alias("n")).filter("n > 0")
    one_redraw = Window.partitionBy("group", "redraw")  # one row per distinct value
    ranked = per_value.select(
        "*", F.sum("n").over(one_redraw.orderBy("value")).alias("up_to"), F.sum("n").over(one_redraw).alias("all")
    )
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1

    def at(rank: F.Column) -> F.Column:
        return F.min(F.when(F.col("up_to") >= rank, F.col("value")))

    medians = ranked.groupBy("group", "redraw").agg(((at(lower) + at(upper)) / 2).alias("median"))

    def of(group: str) -> F.Column:
        return F.max(F.when(F.col("group") == group, F.col("median")))

    both = medians.groupBy("redraw").agg(of(CONTROL).alias("control"), of(TREATMENT).alias("treatment"))
    both = both.withColumn("diff", F.col("treatment") - F.col("control"))

    def seen(column: str) -> F.Column:
        return F.max(F.when(F.col("redraw") == 0, F.col(column)))

    tail = max(1, round(redraws * 0.025))
    diffs = F.sort_array(F.collect_list(F.when(F.col("redraw") > 0, F.col("diff"))))  # one number per redraw
    return both.agg(
        seen("control").alias("control_median"),
        seen("treatment").alias("treatment_median"),
        seen("diff").alias("median_diff"),
        F.try_element_at(diffs, F.lit(tail)).alias("ci_low"),
        F.try_element_at(diffs, F.lit(-tail)).alias("ci_high"),
    ).select(F.lit(metric).alias("metric"), "*")
