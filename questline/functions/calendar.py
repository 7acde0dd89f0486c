"""Calendar parts of a zone-free timestamp and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Date, hour, full day name, ISO week, month and weekend flag of ``ts``.

    The week is the ISO week number while the month stays the calendar one,
    so 2025-12-29 is in week 1 of December.  Day names are written in full
    ('Monday'); Spark's ``dayname`` would abbreviate them.
    """
    day = F.to_date(ts)
    return {
        "date": day,
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.date_format(day, "EEEE"),
        "week": F.weekofyear(day).cast("int"),
        "month": F.month(day).cast("int"),
        "is_weekend": F.dayofweek(day).isin(1, 7),
    }


def date_label(day: Column) -> Column:
    """Three-letter month and two-digit day, as 'Mar 02'."""
    return F.date_format(day, "MMM dd")


def hour_label(hour: Column) -> Column:
    """12-hour clock label: 0 is '12am', 12 is '12pm', 13 is '1pm'."""
    twelve = F.when((hour % 12) == 0, F.lit(12)).otherwise(hour % 12)
    suffix = F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm"))
    return F.when(hour.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(twelve.cast("string"), suffix)
    )


def is_peak_hour(hour: Column) -> Column:
    """Evening and night hours, 19:00 to 02:59."""
    return (hour >= 19) | (hour <= 2)
