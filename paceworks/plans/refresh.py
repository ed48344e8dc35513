"""Nightly rebuild of the published marts and dimensions.

One run reads every source with its declared schema (a missing column fails
the run before anything is written), rebuilds the current order, item and
reservation tables, then the reports that read them, each target replaced
whole.  The run date and run time are fixed once for the whole run and
recorded with the row counts in a refresh log, so rerunning with the same
inputs and parameters writes identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.plans import hotel, orders, pace, reservations, shop
from paceworks.plans.params import PaceParams
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_table
from paceworks.sources.tables import read_tables


SOURCES = ("booked_snapshots", "stay_stats", "ledger_postings", "market_segments", "rate_commissions", "property_map",
           "profile_owners", "budget_sheet", "crs_reservations", "raw_reservations", "raw_orders", "raw_order_items")


def default_run_time(params: PaceParams) -> dt.datetime:
    """Start of the day after the report date: the run time of a nightly run."""
    return dt.datetime.combine(params.as_of + dt.timedelta(days=1), dt.time(0, 0))


def refresh_tables(spark: SparkSession, source_dir: str, target: str,
                   params: PaceParams = PaceParams()) -> dict[str, DataFrame]:
    """Rebuild every published table under ``target``; returns the stored tables."""
    src = read_tables(spark, source_dir, *SOURCES)
    current = {
        "current_orders": overwrite_table(shop.build_current_orders(src["raw_orders"]),
                                          f"{target}/current_orders"),
        "current_order_items": overwrite_table(shop.build_current_items(src["raw_order_items"]),
                                               f"{target}/current_order_items"),
        "current_reservations": overwrite_table(shop.build_current_reservations(src["raw_reservations"]),
                                                f"{target}/current_reservations"),
    }
    builds = {
        "sales_group_dimension": lambda: src["profile_owners"].distinct(),
        "channel_dimension": lambda: reservations.build_channel_dimension(src["crs_reservations"]),
        "property_dimension": lambda: reservations.build_property_dimension(src["property_map"]),
        "pace_department_revenue": lambda: pace.department_revenue_for(src, src["budget_sheet"], params),
        "hotel_order_guests": lambda: hotel.build_hotel_order_guests(
            current["current_orders"], current["current_order_items"], current["current_reservations"]),
        "order_payments_report": lambda: orders.build_order_payments(
            current["current_orders"], current["current_order_items"]),
    }
    stored = {name: overwrite_table(build(), f"{target}/{name}") for name, build in builds.items()}
    return stored


def nightly_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                    params: PaceParams = PaceParams(), run_time: dt.datetime | None = None) -> DataFrame:
    """Run the nightly rebuild; one row per published table with its row count."""
    target = target or job_dir(spark, "nightly_refresh")
    run_time = run_time or default_run_time(params)
    stored = refresh_tables(spark, source_dir, target, params)
    counts = None
    for name, table in stored.items():
        row = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    log = counts.select("table_name", "rows", F.lit(params.as_of).alias("run_date"),
                        F.lit(run_time).cast("timestamp").alias("run_time"))
    return overwrite_table(log, f"{target}/refresh_log").select("table_name", "rows")
