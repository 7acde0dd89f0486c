"""Text helpers for catalog names and display labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Edge white space: spaces, tabs and line breaks (Java's \s class).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_edges(col: Column) -> Column:
    """Remove white space at both ends (``F.trim`` removes only spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_name(col: Column) -> Column:
    """Join key for catalog names: lower-cased, edge white space removed."""
    return F.lower(strip_edges(col))


def primary_genre(genre: Column) -> Column:
    """The first entry of a comma-separated genre list, stripped."""
    return strip_edges(F.substring_index(genre, ",", 1))


def initial_capital(col: Column) -> Column:
    """First letter upper-cased, the rest lower-cased; NULL stays NULL."""
    return F.concat(F.upper(col.substr(F.lit(1), F.lit(1))), F.lower(col.substr(F.lit(2), F.length(col))))


def display_label(col: Column) -> Column:
    """'days_active' becomes 'Days Active'."""
    return F.initcap(F.translate(col, "_", " "))


@F.pandas_udf(StringType())
def nfc_fold(names: pd.Series) -> pd.Series:
    """Lower-case, strip and bring to Unicode NFC, for near-match checks.

    Spark has no Unicode normalization function, so this runs in Arrow
    batches; callers apply it to distinct titles only.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).lower().strip())
    )


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Texts in Unicode NFC; for distinct spellings, like ``nfc_fold``."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))
