"""Who plays when: how long players stay, what they spend, who is in play at one moment, and who never sleeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.quality import dedupe_events
from questline.operators.star import PURCHASE, QUIT, player_profiles, sessions_of
from questline.session import reliable_checkpoint


def cohort_retention(events: DataFrame) -> DataFrame:
    """Of the players who first played in a week, how many play in each later week.

    Weeks start on Monday.  Every cohort has a row for each week up to the
    latest with a session, weeks without activity included.  A player's weeks
    are a set, as long as the log has weeks, so the log is shuffled once.
    """
    week = F.trunc(F.to_date("timestamp"), "week")
    players = (
        sessions_of(events).filter(F.col("player_id").isNotNull())
        .groupBy("player_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    )
    active = players.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count("*").alias("n"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("active"), F.max("week").alias("last")
    )
    last = F.max("last").over(Window.partitionBy())  # over one row per cohort
    weeks = F.posexplode(F.expr("sequence(cohort_week, last, INTERVAL 7 DAY)")).alias("week_number", "week")
    size = F.try_element_at("active", F.col("cohort_week"))
    playing = F.coalesce(F.try_element_at("active", F.col("week")), F.lit(0).cast("bigint"))
    return (
        cohorts.withColumn("last", last).select("cohort_week", "active", weeks)
        .select(
            "cohort_week", "week_number", size.alias("cohort_players"), playing.alias("active_players"),
            (playing / size * 100.0).alias("retention_pct"),
        )
        .orderBy("cohort_week", "week_number")
    )


def _hour_of(moment: Column) -> Column:
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(moment))


def open_hours(events: DataFrame) -> DataFrame:
    """Sessions of known players cut at full hours: ``player_id``, ``slice`` (the hour), ``start`` and ``end`` within it."""
    seconds = (F.col("session_duration_mins") * 60).cast("decimal(18,6)")
    sessions = (
        sessions_of(events).filter(F.col("player_id").isNotNull() & (F.col("session_duration_mins") > 0))
        .select("player_id", F.col("timestamp").alias("start"), (F.col("timestamp") + F.make_dt_interval(secs=seconds)).alias("end"))
        .filter("end > start")
    )
    hours = F.sequence(_hour_of(F.col("start")), _hour_of(F.col("end") - F.expr("INTERVAL '0.000001' SECOND")), F.expr("INTERVAL 1 HOUR"))
    return sessions.select("player_id", "start", "end", F.explode(hours).alias("slice")).select(
        "player_id", "slice", F.greatest("start", "slice").alias("start"),
        F.least(F.col("end"), F.col("slice") + F.expr("INTERVAL 1 HOUR")).alias("end"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Per date: most players in play at one moment, and the earliest such moment.

    Sessions are cut at full hours, and each hour is counted by itself: it
    starts with everyone whose session runs on from the hour before.  So
    neither a player nor a day has to fit into one task.
    """
    pieces = open_hours(events)  # repeated ones change nothing below
    # A player counts once, so overlapping pieces become one stretch of play.
    by_start = Window.partitionBy("player_id", "slice").orderBy("start", F.desc("end"))
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    stretches = (
        pieces.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(by_start))
        .groupBy("player_id", "slice", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    changes = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    ))
    moments = (
        stretches.select("slice", changes.alias("c")).select("slice", "c.*")
        .filter(F.col("at") < F.col("slice") + F.expr("INTERVAL 1 HOUR"))
        .groupBy("slice", "at").agg(F.sum("change").alias("change"))
    )
    playing = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    best = F.max(F.struct(F.col("players"), (-F.col("after")).alias("early"), "at"))
    counted = moments.select("at", playing.alias("players"), (F.col("at") - F.to_date("at").cast("timestamp_ntz")).alias("after"))
    return counted.groupBy(F.to_date("at").alias("date")).agg(best.alias("best")).select(
        "date", F.col("best.players").alias("peak_players"), F.col("best.at").alias("peak_at")
    ).orderBy("date")


def revenue_by_cohort(events: DataFrame) -> DataFrame:
    """Spending per week since first play for each starting week, on the rows of ``cohort_retention``.

    A purchase delivered twice counts once.  Purchases before a player's first
    week count in it, those after the last week with a session in that.
    ``paying_players`` and ``revenue_per_player`` run up to and including the
    week.  Players are counted in the week of their first purchase, so no set
    of players is ever gathered.
    """
    weeks = cohort_retention(events).select("cohort_week", "week_number", "cohort_players")
    week = F.trunc(F.to_date("timestamp"), "week")
    cohorts = sessions_of(events).filter("player_id IS NOT NULL").groupBy("player_id").agg(F.min(week).alias("cohort_week"))
    bought = dedupe_events(events.filter((F.col("event_type") == PURCHASE) & F.col("amount_usd").isNotNull()))
    spent = bought.groupBy("player_id", week.alias("week")).agg(F.sum(F.col("amount_usd").cast("decimal(38,12)")).alias("spent"))
    last = weeks.groupBy("cohort_week").agg(F.max("week_number").alias("last"))
    number = F.greatest(F.lit(0), F.least("last", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")))
    placed = spent.join(cohorts, "player_id").join(last, "cohort_week").withColumn("week_number", number)
    firsts = placed.groupBy("player_id", "cohort_week").agg(F.min("week_number").alias("week_number"))
    payers = firsts.groupBy("cohort_week", "week_number").agg(F.count("*").alias("payers"))
    revenue = placed.groupBy("cohort_week", "week_number").agg(F.sum("spent").alias("spent"))
    so_far = Window.partitionBy("cohort_week").orderBy("week_number")
    filled = weeks.join(revenue, ["cohort_week", "week_number"], "left").join(payers, ["cohort_week", "week_number"], "left").fillna(0, ["spent", "payers"])
    return filled.select(
        "cohort_week", "week_number", "cohort_players", F.sum("payers").over(so_far).alias("paying_players"), F.col("spent").cast("double").alias("revenue_usd"),
        (F.sum("spent").over(so_far).cast("double") / F.col("cohort_players")).alias("revenue_per_player"),
    ).orderBy("cohort_week", "week_number")


def player_survival(events: DataFrame) -> DataFrame:
    """Share of players still with the platform by day since their first session, per player type (Kaplan-Meier).

    A player who hasn't quit is watched until the log ends, and then no longer
    counts as at risk, so newcomers don't pass for loyal ones.  Players become
    counts by type and day at once; the curve is drawn from those.
    """
    quits = events.filter((F.col("event_type") == QUIT) & F.col("player_id").isNotNull())
    quits = quits.groupBy("player_id").agg(F.min(F.to_date("timestamp")).alias("quit"))
    end = events.agg(F.max(F.to_date("timestamp")).alias("end"))  # one row
    watched = player_profiles(events).select("player_id", "player_type", F.to_date("first_seen").alias("joined")).join(quits, "player_id", "left").join(F.broadcast(end))
    day = F.greatest(F.lit(0), F.date_diff(F.coalesce("quit", "end"), "joined")).alias("day")
    by_day = watched.groupBy("player_type", day).agg(F.count("*").alias("players"), F.count("quit").alias("quits"))
    every = by_day.groupBy("player_type").agg(F.max("day").alias("last")).select("player_type", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    both = every.select("*", F.lit(0).alias("players"), F.lit(0).alias("quits")).unionByName(by_day)
    counts = both.groupBy("player_type", "day").agg(F.sum("players").alias("players"), F.sum("quits").alias("quits"))
    by_type = Window.partitionBy("player_type").orderBy("day")  # one row per day
    at_risk = F.sum("players").over(by_type.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = counts.withColumn("at_risk", at_risk)
    return curve.select(
        "player_type", "day", "at_risk", "quits", F.product(1 - F.col("quits") / F.col("at_risk")).over(by_type).alias("survival")
    ).orderBy("player_type", "day")


def unusual_accounts(events: DataFrame, spread: float = 3.0) -> DataFrame:
    """Accounts with sessions in more hours of a week than any person plays.

    ``week_hours`` is a player's largest number of different clock hours with
    a session start in one week.  Listed are those above the upper quartile by
    more than ``spread`` times the distance between the quartiles.  A player is
    first reduced to hours and weeks, so one that plays around the clock takes
    no more room than others, and quartiles come from the at most 168 values.
    """
    day = F.to_date("timestamp")
    hours = sessions_of(events).filter("player_id IS NOT NULL").groupBy("player_id", day.alias("day"), F.hour("timestamp").alias("hour")).agg(F.count("*").alias("n"))
    weeks = hours.groupBy("player_id", F.trunc("day", "week").alias("week")).agg(F.count("*").alias("hours"), F.sum("n").alias("n"))
    players = reliable_checkpoint(weeks.groupBy("player_id").agg(F.max("hours").cast("int").alias("week_hours"), F.sum("n").alias("sessions")))
    values = players.groupBy("week_hours").agg(F.count("*").alias("players"), F.sum("sessions").alias("sessions"))
    low, high = (F.percentile("week_hours", F.lit(p), F.col("players")) for p in (0.25, 0.75))
    limits = values.agg((high + spread * (high - low)).alias("hours_limit"), F.sum("sessions").alias("all_sessions"))  # one row
    return players.join(F.broadcast(limits), F.col("week_hours") > F.col("hours_limit")).select(
        "player_id", "week_hours", "hours_limit", "sessions", (F.col("sessions") / F.col("all_sessions") * 100.0).alias("sessions_pct")
    )
