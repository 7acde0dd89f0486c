"""questline: game-telemetry analytics on Spark.

From a raw client event log and two game catalogs, questline builds a star
schema (sessions, players, games, dates) and computes engagement metrics,
A/B test statistics, a churn model, behavioural segments and report tables.
Every operator is a function from DataFrames to a DataFrame, so the whole
pipeline is one lazy Spark plan per output table.
"""

__version__ = "0.1.0"
