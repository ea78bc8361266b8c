"""Truncate timestamps to UTC days and weeks, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, next_day

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday that starts a timestamp column's UTC week."""
    return date_sub(next_day(utc_day(timestamp_col), "Mon"), 7)
