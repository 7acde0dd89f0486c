"""Cleaning the event log: titles as the catalog spells them, labels in their usual spelling, each event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.text import clean_name, nfc
from questline.operators.quality import dedupe_events
from questline.operators.util import small_lookup

LABELS = ["region", "platform", "player_type"]


def _title_fixes(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """``game`` and the one catalog name it means, for titles that the catalog lacks."""
    names = metadata.select("name").filter("name IS NOT NULL").distinct()
    clean = names.select("name", nfc(clean_name(F.col("name"))).alias("clean"))
    one_name = clean.groupBy("clean").agg(F.min("name").alias("fixed"), F.count("*").alias("n")).filter("n = 1")
    unknown = events.select("game").distinct().join(names, F.col("game") == F.col("name"), "left_anti")
    return unknown.withColumn("clean", nfc(clean_name(F.col("game")))).join(one_name, "clean").select("game", "fixed")


def _label_fixes(events: DataFrame) -> DataFrame:
    """``label``, ``value`` and the most frequent spelling of that value, where it differs."""
    labelled = events.select(F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in LABELS])).alias("l"))
    counts = labelled.groupBy("l.label", "l.value").agg(F.count("*").alias("n")).filter("value IS NOT NULL")
    same = Window.partitionBy("label", "clean").orderBy(F.desc("n"), F.asc("value"))  # one row per spelling
    usual = counts.withColumn("clean", nfc(clean_name(F.col("value")))).withColumn("fixed", F.first("value").over(same))
    return usual.filter("fixed != value").select("label", "value", "fixed")


def clean_events(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Valid events with uniform titles and labels, copies merged and the earliest arrival kept.

    Spellings are equal if they differ only in case, white space at the edges
    and Unicode composition.  A title that the catalog has, or that could mean
    several of its names, stays as it is; so do NULLs.  Cleaning a cleaned log
    changes nothing.
    """
    fixes = {"game": small_lookup(_title_fixes(events, metadata))}
    labels = small_lookup(_label_fixes(events))
    for label in LABELS:
        fixes[label] = labels.filter(F.col("label") == label).select(F.col("value").alias(label), "fixed")
    for column, fix in fixes.items():
        events = events.join(fix, column, "left").withColumn(column, F.coalesce("fixed", column)).drop("fixed")
    return dedupe_events(events)
