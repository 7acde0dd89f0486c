"""Merging fresh catalog-fetch responses into the flat catalogs, and the catalog's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.star import sessions_of
from questline.schemas import GAME_METADATA, STORE_STATS
from questline.sources.responses import parse_game_metadata, parse_store_stats


def _newest_per_key(parsed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the parsed row with the latest fetched_at, ties to the greatest body text.

    A grouped max over a struct ordered (fetched_at, body): partial
    aggregation keeps one candidate per key per task, so retries of one
    hot key never pile up in a task.
    """
    best = F.max(F.struct(F.col("fetched_at"), F.col("body"), *[F.col(c).alias(f"v_{c}") for c in columns]))
    newest = parsed.filter(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_best"))
    return newest.select(*[F.col(f"_best.v_{c}").alias(c) for c in columns])


def upsert(catalog: DataFrame, parsed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Catalog rows whose key is NULL or not refreshed, plus the newest parsed row per refreshed key."""
    fresh = _newest_per_key(parsed, key, columns)
    kept = catalog.select(*columns).join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh)


def upsert_game_metadata(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge the newest successful metadata responses into the game catalog, keyed by game_id."""
    parsed = parse_game_metadata(responses, keep=("fetched_at", "body"))
    return upsert(catalog, parsed, "game_id", GAME_METADATA.names)


def upsert_store_stats(stats: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge the newest successful store responses into the store table, keyed by app_id."""
    parsed = parse_store_stats(responses, keep=("fetched_at", "body"))
    return upsert(stats, parsed, "app_id", STORE_STATS.names)


def catalog_versions(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Every state a catalog game has had, with ``valid_from`` and ``valid_to`` (NULL: from the beginning, until now).

    The flat catalog holds from the beginning, a fetched row from its fetch.
    Of rows for one game and moment the first by the catalog columns counts.
    Rows without a game_id are left out.
    """
    columns = GAME_METADATA.names
    flat = catalog.select(*columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    fetched = parse_game_metadata(responses, keep=("fetched_at",)).withColumnRenamed("fetched_at", "valid_from")
    ordered = F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])  # NULLs last
    states = flat.unionByName(fetched).filter("game_id IS NOT NULL").groupBy("game_id", "valid_from").agg(F.min(ordered).alias("state"))
    by_time = Window.partitionBy("game_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = states.withColumn("earlier", F.lag("state").over(by_time)).filter(~F.col("state").eqNullSafe(F.col("earlier")))
    return changed.select(*[f"state.{c}" for c in columns], "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def catalog_history(events: DataFrame, catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """``catalog_versions`` with the number of ``sessions`` played under each.

    A session belongs to the versions that bear its exact title and were valid
    when it started.  Sessions are counted right after the lookup, so the log
    is read once and not shuffled.
    """
    versions = catalog_versions(catalog, responses)
    spans = versions.select("game_id", F.col("name").alias("game"), "valid_from", "valid_to")
    started = (F.col("valid_from").isNull() | (F.col("timestamp") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))
    )
    played = sessions_of(events).select("game", "timestamp").join(spans, "game").filter(started)
    counts = played.groupBy(F.col("game_id").alias("id"), F.col("valid_from").alias("since")).agg(F.count("*").alias("n"))
    own = (F.col("game_id") == F.col("id")) & F.col("valid_from").eqNullSafe(F.col("since"))
    return versions.join(counts, own, "left").select(*versions.columns, F.coalesce("n", F.lit(0)).alias("sessions"))
