"""Lookups in mapping sheets that list a key more than once.

A mapping sheet is kept by hand, so a code may stand in it several times, at
times with different values.  These helpers state what a report then does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agreed_values(sheet: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key without NULLs: ``value`` if all its rows agree on it, and ``conflicting`` if they do not.

    Rows with a NULL value say nothing.  A key with different values gives
    NULL, because picking one of them would be a guess.
    """
    stated = sheet.dropna(subset=[*keys, value]).groupBy(*keys).agg(F.min(value).alias("_least"), F.max(value).alias("_most"))
    agrees = F.col("_least") == F.col("_most")
    return stated.select(*keys, F.when(agrees, F.col("_least")).alias(value), (~agrees).alias("conflicting"))


def all_values(sheet: DataFrame, columns: Mapping[str, str], key: str) -> DataFrame:
    """Each different combination of ``columns`` (source name to result name) with a non-NULL ``key``.

    Joined to a fact, every match gives a row of its own.
    """
    return sheet.where(F.col(key).isNotNull()).select(*[F.col(c).alias(name) for c, name in columns.items()]).distinct()


def with_overrides(found_code: Column, value: Column, overrides: Mapping[str, str]) -> Column:
    """``value``, or what ``overrides`` sets for the code that the lookup found.

    A code that the sheet lacks was not found, so an override never applies to it.
    """
    if not overrides:
        return value
    table = F.create_map(*[F.lit(text) for pair in overrides.items() for text in pair])
    return F.coalesce(F.try_element_at(table, found_code), value)


def replaced(rows: DataFrame, column: str, table: DataFrame, old: str, new: str) -> DataFrame:
    """``rows`` with the values of ``column`` that ``table`` lists as ``old`` replaced by ``new``; others stay.

    The table lists each ``old`` value once at most.
    """
    known = table.select(F.col(old).alias(column), F.col(new).alias("_given"), F.lit(True).alias("_listed"))
    return (rows.join(known, column, "left")
            .withColumn(column, F.when(F.col("_listed"), F.col("_given")).otherwise(F.col(column))).drop("_given", "_listed"))
