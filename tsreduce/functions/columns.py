"""Column expressions: NaN handling, UTC calendar fields, rounding.

Calendar fields are computed from epoch seconds so that they are UTC whatever the session time
zone is; no Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that averages skip it (Spark ``avg`` would propagate NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts)).cast("int")


def utc_day(ts: Column | str) -> Column:
    return F.dayofmonth(utc_date(ts)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(_seconds(ts) / 3600), F.lit(24)).cast("int")


def time_only(ts: Column | str) -> Column:
    """``MM-dd HH:mm:ss`` of an instant in UTC."""
    secs = _seconds(ts)
    second_of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d-%02d %02d:%02d:%02d",
        utc_month(ts),
        utc_day(ts),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def hour_start_utc(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Instant of a UTC calendar hour."""
    days = F.unix_date(F.make_date(year, month, day)).cast("long")
    return F.timestamp_seconds(days * SECONDS_PER_DAY + hour.cast("long") * 3600)


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round half away from zero."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def round_half_even(col: Column | str, scale: int = 0) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(F.col(col) if isinstance(col, str) else col, scale)
