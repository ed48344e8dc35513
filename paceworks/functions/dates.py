"""Date expressions.  Sessions run in UTC (see ``paceworks.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of a UTC instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(ts)


def month_label(year: Column, month: Column) -> Column:
    """Display month such as ``2024 - 03``."""
    return F.format_string("%d - %02d", year, month)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, for comparing (year, month) pairs."""
    return year * 12 + month
