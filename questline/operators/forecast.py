"""Churn forecast: who of the players still in play will quit soon.

Unlike the churn model over whole lifetimes, features and label don't share a
period here: the model learns from the log as it was some days ago, with the
quits since then as labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.operators import churn, star
from questline.session import reliable_checkpoint

HORIZON_DAYS = 14


def active_players(events: DataFrame, day: dt.date) -> DataFrame:
    """Churn features of the players in the log up to ``day`` who have not quit by then."""
    known = events.filter(F.to_date("timestamp") <= F.lit(day))
    return churn.churn_features(star.player_profiles(known)).filter(~F.col("label"))


def churn_forecast(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that a player quits within ``horizon_days`` after the latest session date.

    Fails when none or all of the players of the earlier snapshot quit.
    """
    last = star.sessions_of(events).agg(F.max(F.to_date("timestamp"))).first()[0]
    if last is None:
        raise ValueError("the log holds no session to learn from")
    cut = last - dt.timedelta(days=horizon_days)
    day = F.to_date("timestamp")
    quits = (
        events.filter((F.col("event_type") == star.QUIT) & (day > F.lit(cut)) & (day <= F.lit(last)) & F.col("player_id").isNotNull())
        .select("player_id").distinct().withColumn("quits", F.lit(True))
    )
    train = active_players(events, cut).drop("label").join(quits, "player_id", "left")
    model = churn.fit_on(reliable_checkpoint(train.withColumn("label", F.coalesce("quits", F.lit(False))).drop("quits")))
    return active_players(events, last).select("player_id", model.probability().alias("churn_probability"))
