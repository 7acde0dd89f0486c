"""A/B experiment: exact-size arms, per-arm moments and the pooled t-test.

Arms are drawn by ranking players on a seeded MD5, so exactly floor(n/2)
land in treatment on any partitioning.  The test itself is one global
aggregate of conditional moments (count, mean, sample variance per arm);
the p-value is a column expression, so nothing but one row reaches the
driver, and that only when the result is shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.functions import round_half_even, seeded_hash, student_t_two_sided_p
from questline.operators.keys import with_dense_key, with_running_total

CONTROL = "control"
TREATMENT = "treatment"
# Below this |Cohen's d| an effect is 'small'; below the next, 'medium'.
EFFECT_SMALL = 0.3
EFFECT_MEDIUM = 0.5
# percentile_approx accuracy: rank error at most count / accuracy.
MEDIAN_ACCURACY = 10_000


def ab_assign(fact: DataFrame, seed: int = 42, unit: str = "player_key") -> DataFrame:
    """Put the floor(n/2) units with the smallest seeded hash in treatment, the rest in control."""
    units = fact.select(unit).filter(F.col(unit).isNotNull()).distinct()
    hashed = units.withColumn("_h", seeded_hash(seed, "ab", F.col(unit)))
    ranked = with_dense_key(hashed, [F.col("_h").asc(), F.col(unit).asc()], "_rank")
    n = ranked.count()
    return ranked.select(
        unit,
        F.when(F.col("_rank") <= F.lit(n // 2), F.lit(TREATMENT)).otherwise(F.lit(CONTROL)).alias("group"),
    )


def player_arms(players: DataFrame, seed: int = 42) -> DataFrame:
    """``player_id`` and ``group`` of ``players`` (``player_id``, ``player_key``), drawn by key."""
    return players.join(ab_assign(players, seed), "player_key").select("player_id", "group")


def arm_sessions(fact: DataFrame, arms: DataFrame, metric: str = "duration_mins") -> DataFrame:
    """Sessions of players in an arm with a non-null metric, as (player, group, value).

    ``arms`` holds ``group`` and the players' keys or ids, whichever ``fact`` has.
    """
    player = _player_column(arms)
    rows = fact.select(player, F.col(metric).alias("value")).filter(F.col(player).isNotNull() & F.col("value").isNotNull())
    return rows.join(arms, player).select(player, "group", "value")


def _player_column(arms: DataFrame) -> str:
    return next(c for c in arms.columns if c != "group")


def _exact_median(values: DataFrame) -> DataFrame:
    """Exact median per group from a histogram of values.

    Values are counted per (group, value) with map-side combining, so only
    distinct values move (durations are whole minutes).  A distributed
    running count over the histogram (range-partitioned, never one task per
    group) places each value's ranks; the middle ranks pick the median.
    """
    hist = values.groupBy("group", "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_running_total(hist, [F.col("group").asc(), F.col("value").asc()], "_c", "_before_all")
    sizes = hist.groupBy("group").agg(F.sum("_c").alias("_n"))
    starts = ranked.groupBy("group").agg(F.min("_before_all").alias("_group_start"))
    placed = ranked.join(F.broadcast(sizes), "group").join(F.broadcast(starts), "group")
    start = F.col("_before_all") - F.col("_group_start")
    end = start + F.col("_c")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return placed.groupBy("group").agg(
        (
            (F.min(F.when((start < lo) & (end >= lo), F.col("value")))
             + F.min(F.when((start < hi) & (end >= hi), F.col("value"))))
            / 2.0
        ).alias("median")
    )


def ab_groups(values: DataFrame, approximate: bool = False) -> DataFrame:
    """Per arm: mean, sample std, count and median (exact, or approximate for huge arms)."""
    moments = values.groupBy("group").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count(F.lit(1)).cast("bigint").alias("count"),
        *(
            [F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).cast("double").alias("median_approx")]
            if approximate
            else []
        ),
    )
    if approximate:
        return moments.orderBy("group")
    return moments.join(_exact_median(values), "group").select("group", "mean", "std", "count", "median").orderBy(
        "group"
    )


def _arm(group: str, col: Column) -> Column:
    return F.when(F.col("group") == F.lit(group), col)


def arm_moments(values: DataFrame) -> DataFrame:
    """One row of per-arm count, mean and sample variance (one global aggregate)."""
    value = F.col("value")
    return values.agg(
        F.count(_arm(CONTROL, value)).alias("n_c"),
        F.count(_arm(TREATMENT, value)).alias("n_t"),
        F.avg(_arm(CONTROL, value)).alias("m_c"),
        F.avg(_arm(TREATMENT, value)).alias("m_t"),
        F.var_samp(_arm(CONTROL, value)).alias("v_c"),
        F.var_samp(_arm(TREATMENT, value)).alias("v_t"),
    )


def t_test(moments: DataFrame, metric: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance Student test of treatment against control, with Cohen's d.

    ``moments`` has one row of n_c, m_c, v_c, n_t, m_t, v_t.  NULL
    statistics, flag and label when an arm has fewer than two values or both
    arms have zero variance.
    """
    n_c, n_t, m_c, m_t, v_c, v_t = (F.col(c) for c in ("n_c", "n_t", "m_c", "m_t", "v_c", "v_t"))
    dof = n_c + n_t - 2
    pooled = ((n_c - 1) * v_c + (n_t - 1) * v_t) / dof
    valid = (n_c >= 2) & (n_t >= 2) & ((v_c > 0) | (v_t > 0))
    t = F.when(valid, (m_t - m_c) / F.sqrt(pooled * (F.lit(1.0) / n_c + F.lit(1.0) / n_t)))
    d = F.when(valid, (m_t - m_c) / F.sqrt((v_c + v_t) / 2.0))
    stats = moments.select(
        "*",
        t.alias("_t"),
        student_t_two_sided_p(t, F.when(valid, dof)).alias("_p"),
        d.alias("_d"),
    )
    label = (
        F.when(F.col("_d").isNull(), F.lit(None).cast("string"))
        .when(F.abs(F.col("_d")) < EFFECT_SMALL, F.lit("small"))
        .when(F.abs(F.col("_d")) < EFFECT_MEDIUM, F.lit("medium"))
        .otherwise(F.lit("large"))
    )
    return stats.select(
        F.lit(metric).alias("metric"),
        round_half_even(m_c, 2).alias("control_mean"),
        round_half_even(m_t, 2).alias("treatment_mean"),
        round_half_even(F.try_divide(m_t - m_c, m_c) * 100.0, 2).alias("lift_pct"),
        n_c.cast("bigint").alias("control_n"),
        n_t.cast("bigint").alias("treatment_n"),
        round_half_even(F.col("_t"), 4).alias("t_statistic"),
        round_half_even(F.col("_p"), 6).alias("p_value"),
        (F.col("_p") < F.lit(alpha)).alias("statistically_significant"),
        round_half_even(F.col("_d"), 4).alias("cohens_d"),
        label.alias("effect_size_label"),
    )


def ab_test(values: DataFrame, metric: str = "session_duration_mins", alpha: float = 0.05) -> DataFrame:
    """The pooled t-test on (group, value) rows: moments, then ``t_test``."""
    return t_test(arm_moments(values), metric, alpha)


def per_player_values(fact: DataFrame, arms: DataFrame, metric: str = "duration_mins") -> DataFrame:
    """Each player's mean value with its arm: the unit of randomisation.

    Sessions are averaged before they meet the arms, so a player with very
    many sessions is combined map-side and joined as one row.
    """
    player = _player_column(arms)
    means = fact.filter(F.col(player).isNotNull() & F.col(metric).isNotNull()).groupBy(player).agg(F.avg(metric).alias("value"))
    return means.join(arms, player).select(player, "group", "value")


def daily_arm_means(fact: DataFrame, arms: DataFrame, metric: str = "duration_mins") -> DataFrame:
    """Mean ``metric`` of each arm by date, with the daily lift, unrounded.

    Players' sums per day are formed first, then joined with the arms.
    """
    player = _player_column(arms)
    rows = fact.filter(F.col(player).isNotNull() & F.col(metric).isNotNull())
    per_player = rows.groupBy(player, "date").agg(F.sum(metric).alias("total"), F.count(metric).alias("n"))

    def of(arm: str, column: str) -> Column:
        return F.sum(F.when(F.col("group") == arm, F.col(column)))

    days = per_player.join(arms, player).groupBy("date").agg(
        F.try_divide(of(CONTROL, "total"), of(CONTROL, "n")).alias("control_mean"),
        F.try_divide(of(TREATMENT, "total"), of(TREATMENT, "n")).alias("treatment_mean"),
        F.coalesce(of(CONTROL, "n"), F.lit(0)).alias("control_n"),
        F.coalesce(of(TREATMENT, "n"), F.lit(0)).alias("treatment_n"),
    )
    lift = F.try_divide(F.col("treatment_mean") - F.col("control_mean"), F.col("control_mean")) * 100.0
    return days.select("date", "control_mean", "treatment_mean", lift.alias("lift_pct"), "control_n", "treatment_n").orderBy("date")
