"""Payment states of shop orders over time, so that any past day can be reported again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceworks.session import source_job_dir
from paceworks.sources.sinks import overwrite_table, read_stored, stored_mark
from paceworks.sources.tables import read_table

STATE = ["PaymentStatus", "Status", "TotalPayment"]


def order_states(versions: DataFrame) -> DataFrame:
    """One state per order and time: that of the version loaded last, then the greatest payment columns."""
    last = Window.partitionBy("Id", "valid_from").orderBy(*[F.desc_nulls_last(c) for c in ("processed_date", *STATE)])
    return versions.withColumn("_place", F.row_number().over(last)).where(F.col("_place") == 1).select(
        "Id", "valid_from", "processed_date", *STATE)


def state_periods(states: DataFrame) -> DataFrame:
    """Periods of unchanged state per order; each ends where the next begins, the last one is open."""
    in_time = Window.partitionBy("Id").orderBy("valid_from")
    state = F.struct(*STATE)
    changes = states.withColumn("_before", F.lag(state).over(in_time)).where(~F.col("_before").eqNullSafe(state))
    return changes.select("Id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *STATE)


def load_order_versions(versions: DataFrame, target: str) -> DataFrame:
    """Add raw order versions to the history stored at ``target``, and return its periods.

    States are stored beside the periods, because a late version may split a
    period where an equal state was confirmed later.  Versions that are loaded
    again change nothing.
    """
    arrived = order_states(versions.select("Id", F.coalesce("modifiedDate", "CreatedDate").alias("valid_from"), "processed_date", *STATE))
    spark = versions.sparkSession
    loads = stored_mark(spark, f"{target}/states") or 0
    if loads:
        arrived = order_states(read_stored(spark, f"{target}/states").unionByName(arrived))
    states = overwrite_table(arrived, f"{target}/states", mark=loads + 1)
    return overwrite_table(state_periods(states), f"{target}/periods")


def order_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Periods of unchanged payment state of every order of a folder of tables."""
    return load_order_versions(read_table(spark, source_dir, "raw_orders"),
        target or source_job_dir(spark, "order_history", source_dir))
