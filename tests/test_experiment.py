import math

from pyspark.sql import functions as F
from questline.operators import experiment


def test_arms_have_exact_size(spark):
    fact = spark.createDataFrame([(k,) for k in [1, 2, 3, 4, 5, 5, None]], "player_key bigint")
    arms = experiment.ab_assign(fact)
    groups = {r["group"]: r["n"] for r in arms.groupBy("group").agg(F.count("*").alias("n")).collect()}
    assert groups == {"treatment": 2, "control": 3}
    again = experiment.ab_assign(fact.repartition(3))
    assert sorted(map(tuple, arms.collect())) == sorted(map(tuple, again.collect()))


def test_pooled_t_test_and_cohens_d(spark):
    control = [10.0, 12.0, 11.0, 13.0, 9.0]
    treatment = [14.0, 15.0, 13.0, 16.0]
    values = spark.createDataFrame([("control", v) for v in control] + [("treatment", v) for v in treatment], "group string, value double")
    row = experiment.ab_test(values).first()
    mc, mt = sum(control) / 5, sum(treatment) / 4
    vc = sum((x - mc) ** 2 for x in control) / 4
    vt = sum((x - mt) ** 2 for x in treatment) / 3
    sp = ((4 * vc) + (3 * vt)) / 7
    t = (mt - mc) / math.sqrt(sp * (1 / 5 + 1 / 4))
    assert math.isclose(row["t_statistic"], round(t, 4), abs_tol=1e-4)
    assert math.isclose(row["cohens_d"], round((mt - mc) / math.sqrt((vc + vt) / 2), 4), abs_tol=1e-4)
    assert row["lift_pct"] == round((mt - mc) / mc * 100, 2) and row["statistically_significant"]
    assert row["effect_size_label"] == "large"


def test_degenerate_arms_give_null_statistics(spark):
    one = spark.createDataFrame([("control", 1.0), ("treatment", 2.0), ("treatment", 3.0)], "group string, value double")
    flat = spark.createDataFrame([("control", 1.0), ("control", 1.0), ("treatment", 2.0), ("treatment", 2.0)], "group string, value double")
    for values in (one, flat):
        row = experiment.ab_test(values).first()
        assert row["t_statistic"] is None and row["p_value"] is None and row["effect_size_label"] is None
        assert row["statistically_significant"] is None


def test_exact_median_interpolates_even_counts(spark):
    values = spark.createDataFrame(
        [("control", v) for v in [1.0, 2.0, 3.0, 10.0]] + [("treatment", v) for v in [5.0, 1.0, 9.0]], "group string, value double"
    )
    got = {r["group"]: r["median"] for r in experiment.ab_groups(values).collect()}
    assert got == {"control": 2.5, "treatment": 5.0}


def test_known_moments_give_known_statistics(spark):
    # Per-arm (count, mean, variance) of a published run; variances are the squared sample deviations.
    moments = spark.createDataFrame(
        [(7009, 7108, 135.511913, 156.775070, 77.381628**2, 85.883288**2)],
        "n_c bigint, n_t bigint, m_c double, m_t double, v_c double, v_t double",
    )
    row = experiment.t_test(moments, "session_duration_mins").first()
    assert row["lift_pct"] == 15.69 and row["t_statistic"] == 15.4472 and row["p_value"] == 0.0
    assert row["cohens_d"] == 0.2601 and row["effect_size_label"] == "small" and row["statistically_significant"]
