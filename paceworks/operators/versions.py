"""Resolving record versions.

Raw shop tables receive a new row for every change of a record, and the same
version may be loaded twice.  ``latest_version`` keeps the newest version
per id.  It is written as ``row_number() == 1`` over the id, which Spark
plans with a partial window group limit before the shuffle: each task keeps
only its newest row per id, so an id with a huge number of versions never
sends them all to one task.

``keep_group_max`` keeps every row whose value equals its group's maximum.
It aggregates the maxima (with map-side partial aggregation) and joins them
back on the group key, instead of a window over the whole group, so that a
hot group is split by the adaptive skew-join handling rather than sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   tie_breakers: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: greatest ``order`` values first, NULL lowest.

    Versions tied on every ``order`` column are broken by ``tie_breakers``
    (by default every other column, greatest first), so repeated runs keep
    the same row.
    """
    keys = list(keys)
    order = list(order)
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in keys and c not in order]
    ordering = [F.col(c).desc_nulls_last() for c in [*order, *tie_breakers]]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.filter(present)
              .withColumn("_version_rank", F.row_number().over(window))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def _join_back(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-group statistics to each row; NULL keys match each other."""
    renamed = stats.select(*[F.col(k).alias(f"_grp_{i}") for i, k in enumerate(keys)],
                           *[c for c in stats.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        test = df[k].eqNullSafe(renamed[f"_grp_{i}"])
        cond = test if cond is None else cond & test
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_grp_{i}" for i in range(len(keys))])


def keep_group_max(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group.

    NULL keys form a group; a NULL value never qualifies, so a group whose
    values are all NULL keeps nothing.  Ties are all kept.
    """
    keys = list(keys)
    tagged = df.withColumn("_value", value)
    maxima = tagged.groupBy(*keys).agg(F.max("_value").alias("_group_max"))
    return (_join_back(tagged, maxima, keys)
            .filter(F.col("_value") == F.col("_group_max"))
            .drop("_value", "_group_max"))


def keep_last_change_day(df: DataFrame, keys: Sequence[str], modified_day: Column,
                         created_day: Column) -> DataFrame:
    """Rows of each group's last modification day, else its last creation day.

    When any row of the group has a modification day, rows on the latest
    one are kept; a group never modified keeps the rows of its latest
    creation day.  Ties are all kept.
    """
    keys = list(keys)
    tagged = df.withColumn("_mod_day", modified_day).withColumn("_new_day", created_day)
    stats = tagged.groupBy(*keys).agg(F.max("_mod_day").alias("_last_mod"),
                                      F.max("_new_day").alias("_last_new"))
    keep = F.when(F.col("_last_mod").isNotNull(), F.col("_mod_day") == F.col("_last_mod")) \
            .otherwise(F.col("_new_day") == F.col("_last_new"))
    return (_join_back(tagged, stats, keys)
            .filter(keep)
            .drop("_mod_day", "_new_day", "_last_mod", "_last_new"))


def count_per_group(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Attach the number of rows sharing ``key``; NULL for a NULL key."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return df.join(counts, on=key, how="left")
