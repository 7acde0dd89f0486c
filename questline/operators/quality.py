"""Data quality on the raw event log: rule checks, quarantine and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.schemas import EVENT_IDENTITY, EVENT_TYPES

# Schema rules, in report order: name and the condition under which a row breaks it.
def event_rules() -> list[tuple[str, Column]]:
    event = F.col("event_type")
    return [
        ("null_player_id", F.col("player_id").isNull()),
        ("null_timestamp", F.col("timestamp").isNull()),
        ("unknown_event_type", event.isNull() | ~event.isin(*EVENT_TYPES)),
        (
            "session_without_duration",
            (event == F.lit("session_start"))
            & (F.col("session_duration_mins").isNull() | (F.col("session_duration_mins") < 0)),
        ),
        ("purchase_without_amount", (event == F.lit("purchase")) & F.col("amount_usd").isNull()),
        (
            "churn_flag_mismatch",
            ~F.coalesce(F.col("is_churned") == F.coalesce(event == F.lit("quit_game"), F.lit(False)), F.lit(False)),
        ),
    ]


def rule_violations(events: DataFrame) -> DataFrame:
    """Rows breaking each rule, all rules present; one aggregate pass."""
    rules = event_rules()
    counts = events.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stacked = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("bad_rows")) for name, _ in rules])
    return counts.select(F.inline(stacked))


def with_broken_rules(events: DataFrame) -> DataFrame:
    """Each row with the list of rules it breaks (empty when clean)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in event_rules()])
    return events.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their broken_rules); together they are the input."""
    tagged = with_broken_rules(events)
    clean = tagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    quarantine = tagged.filter(F.size("broken_rules") > 0)
    return clean, quarantine


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event (equal in all ten identity columns, NULL equal to NULL), earliest arrival kept.

    A grouped min: copies are combined map-side, so even a group of copies
    holding a large share of the log never gathers in one task.
    """
    return events.groupBy(*EVENT_IDENTITY).agg(F.min("received_at").alias("received_at")).select(
        *EVENT_IDENTITY, "received_at"
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    rows = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)
