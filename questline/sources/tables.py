"""Readers for the raw inputs: the event log and the two flat catalogs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline import schemas


# CSV dialect: a header line, quotes doubled inside quoted fields (RFC 4180), line breaks allowed in quotes.
# Edge spaces and microseconds are part of the values.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at its path, as opposed to being unreadable."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_declared(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``path`` with a declared schema, failing on a missing table or column.

    The file's own schema is looked at only to check that the required
    columns exist (for Parquet that reads footers, not data); the rows are
    then read with ``schema`` so types never depend on inference.
    """
    required = [f.name for f in schema.fields] if required is None else required
    if fmt == "csv":
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{path} lacks required columns {missing}")
        optional = [f for f in schema.fields if f.name not in header]
        file_schema = StructType([schema[c] if c in schema.names else None for c in header])
        if any(f is None for f in file_schema.fields):
            extra = [c for c in header if c not in schema.names]
            raise ValueError(f"{path} has undeclared columns {extra}")
        df = spark.read.schema(file_schema).options(**CSV_OPTIONS).csv(path)
        return _conform(df, schema) if optional else df.select(schema.names)
    found = spark.read.format(fmt).load(path).columns
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    usable = StructType([f for f in schema.fields if f.name in found])
    df = spark.read.schema(usable).format(fmt).load(path)
    return _conform(df, schema)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw event log with its eleven declared columns, rows unchanged."""
    return read_declared(spark, path, schemas.PLAYER_EVENTS, schemas.PLAYER_EVENTS_REQUIRED, fmt)


def read_with_fallback(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fallback: DataFrame,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a catalog, or return the whole ``fallback`` if it is missing, unreadable or empty.

    The choice is made once, on the driver, from cheap checks (a footer read
    and a one-row probe), so the result is always one source, never a mix.
    """
    try:
        probe = spark.read.format(fmt).option("header", True).load(path)
        if not probe.columns:
            raise ValueError("no columns")
        table = read_declared(spark, path, schema, required=[], fmt=fmt)
        if table.limit(1).count() == 0:
            raise ValueError("no rows")
        return table
    except Exception:  # missing, unreadable or empty: any failure to read picks the fallback
        return _conform(fallback, schema)


def read_game_metadata(spark: SparkSession, path: str, fallback: DataFrame, fmt: str = "parquet") -> DataFrame:
    """The flat game catalog, or ``fallback`` when it is missing, unreadable or empty."""
    return read_with_fallback(spark, path, schemas.GAME_METADATA, fallback, fmt)


def read_store_stats(spark: SparkSession, path: str, fallback: DataFrame, fmt: str = "parquet") -> DataFrame:
    """The flat store statistics, or ``fallback`` when missing, unreadable or empty."""
    return read_with_fallback(spark, path, schemas.STORE_STATS, fallback, fmt)


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed HTTP responses of a catalog fetch."""
    return read_declared(spark, path, schemas.RESPONSES, ["request_id", "request_name", "status", "body"], fmt)
