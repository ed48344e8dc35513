"""Load-time quality checks: tag each row with its first failing reason.

Clean rows and the rest are stored apart, by reason, so a load never silently
drops rows; the report counts rows per outcome and the counts add up to the
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.sources.sinks import overwrite_partitions, read_stored

VALID = "valid"


def first_failing_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check that fails, else ``valid``.

    Each check is (reason, failing condition); a NULL condition counts as
    passing.
    """
    expr = None
    for reason, failing in checks:
        test = F.coalesce(failing, F.lit(False))
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr.otherwise(F.lit(VALID))


def split_quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]], path: str, reason_col: str = "reason") -> DataFrame:
    """Store all rows by their reason, in one pass over the source, and return row counts per reason.

    ``clean_rows`` and ``quarantined_rows`` read the two parts.  The counts
    are read back from the stored table, so the report describes what was
    written.
    """
    overwrite_partitions(df.withColumn(reason_col, first_failing_reason(checks)), path, reason_col)
    return read_stored(df.sparkSession, path).groupBy(reason_col).agg(F.count("*").alias("rows"))


def clean_rows(spark: SparkSession, path: str, reason_col: str = "reason") -> DataFrame:
    """The stored rows that passed all checks."""
    return read_stored(spark, path).where(F.col(reason_col) == VALID).drop(reason_col)


def quarantined_rows(spark: SparkSession, path: str, reason_col: str = "reason") -> DataFrame:
    """The stored rows that failed a check, with the first reason."""
    return read_stored(spark, path).where(F.col(reason_col) != VALID)
