"""Partitioned loads replace only the dates they load."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paceworks.operators import quality
from paceworks.plans import pace
from paceworks.sources.sinks import overwrite_partitions, overwrite_table, read_stored
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_reload_replaces_one_date(spark, scratch):
    source = data_dir("sf0.001")
    target = os.path.join(scratch, "snapshots")
    once = _rows(pace.snapshot_partition_load(spark, source, target))
    dates = [r[0] for r in once][:3]
    again = _rows(pace.snapshot_partition_load(spark, source, target, dates=dates[:1]))
    assert again == once
    stored = read_stored(spark, target)
    assert stored.count() == spark.read.parquet(os.path.join(source, "booked_snapshots.parquet")).count()


def test_quarantine_counts_add_up(spark, scratch):
    source = data_dir("odd")
    report = {r["reason"]: r["rows"] for r in pace.posting_quarantine(spark, source, scratch).collect()}
    total = spark.read.parquet(os.path.join(source, "ledger_postings.parquet")).count()
    assert sum(report.values()) == total
    clean = quality.clean_rows(spark, scratch)
    assert clean.count() == report["valid"]
    held = quality.quarantined_rows(spark, scratch)
    assert held.count() == total - clean.count()
    assert held.filter(F.col("reason") == "valid").count() == 0


def test_smaller_source_and_emptied_date_leave_no_old_rows(spark, scratch):
    target = os.path.join(scratch, "snapshots")
    pace.snapshot_partition_load(spark, data_dir("sf0.01"), target)
    source = data_dir("sf0.001")
    loaded = _rows(pace.snapshot_partition_load(spark, source, target))
    assert sum(row[1] for row in loaded) == spark.read.parquet(os.path.join(source, "booked_snapshots.parquet")).count()
    day = loaded[0][0]
    emptied = read_stored(spark, target).where(F.col("business_date") != day)
    overwrite_partitions(emptied.where(F.lit(False)), target, "business_date", [day])
    assert read_stored(spark, target).where(F.col("business_date") == day).count() == 0
    assert read_stored(spark, target).count() == sum(row[1] for row in loaded[1:])


def test_failed_rebuild_keeps_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken on purpose"):
        overwrite_table(spark.range(3).select(F.raise_error(F.lit("broken on purpose")).cast("bigint").alias("id")), path)
    assert read_stored(spark, path).count() == 3


def test_load_stopped_before_its_log_line_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "table")
    overwrite_partitions(spark.range(6).selectExpr("id", "id % 3 AS part"), path, "part")
    # What a killed load leaves: some rows of a new version, and no line in the log.
    spark.range(9).selectExpr("id", "id % 3 AS part").write.partitionBy("part").parquet(f"{path}/data/version=000000002-killed")
    assert read_stored(spark, path).count() == 6
    overwrite_partitions(spark.range(1).selectExpr("id + 10 AS id", "1L AS part"), path, "part", [1, 2])
    assert _rows(read_stored(spark, path)) == [(0, 0), (3, 0), (10, 1)]
    overwrite_partitions(read_stored(spark, path).where("part = 0"), path, "part")
    assert _rows(read_stored(spark, path)) == [(0, 0), (3, 0)]
