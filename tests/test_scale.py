from questline import session
from questline.plans import jobs
from questline.plans.inputs import open_star


def test_a_long_log_gets_more_shuffle_partitions(spark, sf0001, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected = sorted(jobs.fact_sessions(spark, sf0001).collect(), key=lambda r: r.session_key)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 500)
    events = open_star(spark, sf0001).inputs.events
    assert int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) == -(-events.count() // 500) > usual
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == usual
    assert sorted(jobs.fact_sessions(spark, sf0001).collect(), key=lambda r: r.session_key) == expected


def test_tasks_over_a_long_log_stay_small(spark, sf0001, monkeypatch):
    split, merged = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 500)
    caller = session.own_session(spark)
    caller.conf.set(merged, "1m")
    conf = open_star(caller, sf0001).inputs.events.sparkSession.conf
    assert int(conf.get(split)) == session.TASK_BYTES[split]
    assert int(conf.get(merged)) == 1 << 20  # smaller already
    assert caller.conf.get(merged) == "1m"
    assert int(conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")) <= 32 << 20  # splits a busy account's rows
