"""Results checked against values worked out from the inputs in plain Python."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from questline.operators import experiment
from questline.plans import jobs
from questline.plans.inputs import open_star
from questline.streaming import jobs as streams


def test_daily_arm_means(spark):
    day = dt.date(2026, 3, 2)
    fact = spark.createDataFrame(
        [(1, day, 10.0), (1, day, 20.0), (2, day, 30.0), (2, dt.date(2026, 3, 3), 5.0), (None, day, 99.0), (1, day, None)],
        "player_key long, date date, duration_mins double",
    )
    arms = spark.createDataFrame([(1, "control"), (2, "treatment")], "player_key long, group string")
    found = [tuple(r) for r in experiment.daily_arm_means(fact, arms).collect()]
    assert found == [(day, 15.0, 30.0, 100.0, 2, 1), (dt.date(2026, 3, 3), None, 5.0, None, 0, 1)]
    means = {r.player_key: (r.group, r.value) for r in experiment.per_player_values(fact, arms).collect()}
    assert means == {1: ("control", 15.0), 2: ("treatment", 17.5)}


def test_warehouse_answers_sql(spark, sf0001):
    found = jobs.warehouse_sql(spark, sf0001).collect()
    keyed = open_star(spark, sf0001).game_sessions.filter("game_key IS NOT NULL").count()
    assert sum(r.sessions for r in found) == keyed > 0


def test_player_keys_are_those_of_the_dimension(spark, sf0001):
    opened = open_star(spark, sf0001)
    keys = lambda df: {(r.player_id, r.player_key) for r in df.select("player_id", "player_key").collect()}
    assert keys(opened.player_keys) == keys(opened.dim_players)


def test_late_copies_are_dropped_by_the_stream(spark, sf0001, scratch):
    """A copy that comes three days after the first, in a later file."""
    events = jobs.read_events(spark, sf0001).limit(50)
    first = events.dropDuplicates([c for c in events.columns if c != "received_at"])
    landing = f"{scratch}/in"
    first.coalesce(1).write.mode("append").parquet(landing)
    first.withColumn("received_at", first.received_at + dt.timedelta(days=3)).coalesce(1).write.mode("append").parquet(landing)
    streams.start_dedupe_events(spark, landing, f"{scratch}/out", f"{scratch}/state", max_files_per_trigger=1).awaitTermination()
    written = streams.read_dedupe_events(spark, f"{scratch}/out")
    assert sorted(map(str, written.collect())) == sorted(map(str, first.collect()))


def test_copies_without_a_timestamp_are_dropped_by_the_stream(spark, sf0001, scratch):
    events = jobs.read_events(spark, sf0001).limit(3)
    undated = events.limit(1).withColumn("timestamp", F.lit(None).cast("timestamp_ntz"))
    landing = f"{scratch}/in"
    for batch in (undated, undated.unionByName(events), undated):
        batch.coalesce(1).write.mode("append").parquet(landing)
    streams.start_dedupe_events(spark, landing, f"{scratch}/out", f"{scratch}/state", max_files_per_trigger=1).awaitTermination()
    written = streams.read_dedupe_events(spark, f"{scratch}/out")
    assert written.filter("timestamp IS NULL").count() == 1
    assert written.filter("timestamp IS NOT NULL").count() == events.drop("received_at").distinct().count()
