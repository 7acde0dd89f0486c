"""Physical plans: filters and projections reach the scan, and the hot path stays in the JVM."""

from questline.operators import star
from questline.plans import jobs


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(df) -> int:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").count("FileScan parquet")


def test_engagement_plan_prunes_and_pushes_down(spark, sf001):
    plan = _plan(jobs.daily_active(spark, sf001))
    assert "EqualTo(event_type,session_start)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "event_type" in line][0]
    assert "amount_usd" not in scan and "received_at" not in scan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_player_profiles_scan_the_log_once(spark, sf001):
    events = jobs.read_events(spark, sf001)
    assert _scans(star.player_combos(events)) == 1
    # Profiles read the kept combinations, not the log.
    assert _scans(star.player_profiles(events)) == 0


def test_player_profiles_take_one_shuffle_after_their_combinations(spark, sf001):
    profiles = star.player_profiles(jobs.read_events(spark, sf001))
    plan = profiles._sc._jvm.PythonSQLUtils.explainString(profiles._jdf.queryExecution(), "simple")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_engagement_needs_no_player_dimension(spark, sf001):
    for job in (jobs.daily_active, jobs.regional_stats, jobs.hourly_pattern):
        plan = _plan(job(spark, sf001))
        assert "Join" not in plan and "Scan ExistingRDD" not in plan


def test_arms_read_the_log_at_most_once(spark, sf001):
    # The player keys are a finished table by then.
    assert _scans(jobs.ab_assign(spark, sf001)) == 0
    for job in (jobs.ab_test, jobs.ab_test_per_player, jobs.ab_test_sessions_by_arm_per_day):
        assert _scans(job(spark, sf001)) == 1


def test_active_players_are_kept_by_day_before_their_totals(spark, sf001):
    # Players are only shuffled before they are counted in each slice; the running totals start from counts by day.
    assert "player_id" not in _plan(jobs.active_players_cube(spark, sf001))


def test_a_minute_of_many_purchases_is_gone_through_once(spark, sf001):
    # A frame up to the last row is read anew for each row, which is quadratic for a busy account.
    assert "unboundedfollowing" not in _plan(jobs.fact_purchases(spark, sf001))


def test_sessions_are_shuffled_by_hour_only_once(spark, sf001):
    plan = _plan(jobs.peak_concurrency(spark, sf001))
    assert len([line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(player_id")]) == 1


def test_numbered_sessions_are_not_shuffled_again(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for players too many to broadcast
    try:
        assert "hashpartitioning" not in _plan(jobs.fact_sessions(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
