"""Flattening raw catalog-fetch responses into catalog rows.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``:
NULL, HTML error pages and JSON cut short give NULL, and only bodies whose
top level is an object are kept (``{}`` included).  Fields are then read
with ``try_variant_get``, which casts numeric text and yields NULL for
anything that is not a number, so no record raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.functions import round_half_even

_BODY = "_ql_body"


def successful_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 rows whose body parses as a JSON object, with the parsed body."""
    parsed = responses.filter(F.col("status") == 200).withColumn(_BODY, F.try_parse_json(F.col("body")))
    return parsed.filter(F.col(_BODY).isNotNull() & F.schema_of_variant(F.col(_BODY)).startswith("OBJECT<"))


def _get(path: str, kind: str) -> Column:
    return F.try_variant_get(F.col(_BODY), path, kind)


def _names(path: str, inner: str) -> Column:
    """List elements' ``inner`` names joined by ', '; absent, null or empty lists give ''."""
    items = F.try_variant_get(F.col(_BODY), path, "array<variant>")
    names = F.transform(items, lambda v: F.try_variant_get(v, inner, "string"))
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def game_metadata_rows(bodies: DataFrame) -> list[Column]:
    return [
        _get("$.id", "bigint").alias("game_id"),
        _get("$.slug", "string").alias("slug"),
        _get("$.name", "string").alias("name"),
        _get("$.released", "string").alias("released"),
        _get("$.rating", "double").alias("rating"),
        _get("$.ratings_count", "bigint").alias("ratings_count"),
        _get("$.metacritic", "bigint").alias("metacritic"),
        _get("$.playtime", "bigint").alias("playtime_avg_hrs"),
        _names("$.genres", "$.name").alias("genres"),
        _names("$.platforms", "$.platform.name").alias("platforms"),
        _get("$.esrb_rating.name", "string").alias("esrb_rating"),
    ]


def parse_game_metadata(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog rows from successful metadata responses; repeated attempts stay repeated."""
    bodies = successful_bodies(responses)
    return bodies.select(*game_metadata_rows(bodies), *keep)


def _count(path: str) -> Column:
    return F.coalesce(_get(path, "bigint"), F.lit(0)).cast("bigint")


def parse_store_stats(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store rows from successful store responses, with defaults and prices in dollars."""
    bodies = successful_bodies(responses)
    return bodies.select(
        F.col("request_id").try_cast("bigint").alias("app_id"),
        F.coalesce(_get("$.name", "string"), F.col("request_name")).alias("name"),
        F.coalesce(_get("$.owners", "string"), F.lit("0 .. 0")).alias("owners_estimate"),
        _count("$.players_2weeks").alias("players_2weeks"),
        _count("$.players_forever").alias("players_forever"),
        _count("$.average_2weeks").alias("average_2weeks_mins"),
        _count("$.median_2weeks").alias("median_2weeks_mins"),
        _count("$.average_forever").alias("average_forever_mins"),
        _count("$.median_forever").alias("median_forever_mins"),
        _count("$.positive").alias("positive_reviews"),
        _count("$.negative").alias("negative_reviews"),
        F.coalesce(round_half_even(_get("$.price", "double") / 100.0, 2), F.lit(0.0)).alias("price_usd"),
        *keep,
    )
