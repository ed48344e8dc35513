"""Stored tables that are replaced whole or by partition, in one step.

Every load writes its rows once, to a version folder of its own, and then adds
a line to the table's log.  Readers see what the log names, so a load counts
from that line on: one that is stopped earlier leaves the table as it was, and
a table can be rebuilt from itself.  Older versions stay on disk for whoever
still reads them; everything that ``read_stored`` does not name may be removed
once no job is running.

    <path>/data/version=<number>-<name>/...    rows
    <path>/log/...                             one line for each load, or for each partition that it replaced
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: ``value`` is the partition that a load replaced, NULL for the whole table; ``mark`` is the caller's own number.
LOG = "number bigint, version string, value string, partition string, columns string, mark bigint"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's log, or None if nothing was ever stored."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest(log: DataFrame | None, whole: bool = False) -> Row | None:
    """The last load, or the last one that replaced the whole table."""
    if log is None:
        return None
    return (log.where("value IS NULL") if whole else log).orderBy(F.desc("number"), F.desc("version")).first()


def _store(df: DataFrame, path: str, partition: str | None = None, values: Sequence[Any] | None = None,
           mark: int | None = None) -> None:
    spark = df.sparkSession
    last = _newest(_log(spark, path))
    number = last["number"] + 1 if last else 1
    version = f"{number:09d}-{uuid.uuid4().hex[:12]}"
    writer = df.hint("rebalance", partition).write.partitionBy(partition) if partition else df.write
    writer.parquet(f"{path}/data/version={version}")
    replaced = [None] if values is None else sorted({str(value) for value in values})
    lines = [(number, version, value, partition, df.schema.json(), mark) for value in replaced]
    spark.createDataFrame(lines, LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def overwrite_table(df: DataFrame, path: str, mark: int | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table; ``mark`` is kept with it."""
    _store(df, path, mark=mark)
    return read_stored(df.sparkSession, path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, loaded: Sequence[Any] | None = None) -> None:
    """Replace the ``loaded`` partitions of ``path``, or the whole table if ``loaded`` is None.

    A loaded value without rows in ``df`` becomes an empty partition.  Rows
    are rebalanced by the partition column before the write: adaptive
    execution packs small values into one task and splits a value that holds
    many rows over several.
    """
    if loaded is None or len(loaded):
        _store(df, path, partition_col, loaded)


def stored_mark(spark: SparkSession, path: str) -> int | None:
    """The ``mark`` of the table's last load; None without any."""
    last = _newest(_log(spark, path))
    return last["mark"] if last else None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a stored table.

    Of a partitioned table, each partition is read from the last version that
    replaced it.  Versions older than the last whole load are not listed among
    the files to read.
    """
    log = _log(spark, path)
    last, whole = _newest(log), _newest(log, whole=True)
    if last is None:
        raise ValueError(f"no table is stored at {path}")
    columns = StructType.fromJson(json.loads(last["columns"]))
    if last["partition"] is None:
        return spark.read.schema(columns).parquet(f"{path}/data/version={last['version']}")
    rows = spark.read.schema(StructType([*columns.fields, StructField("version", StringType())])).parquet(f"{path}/data")
    first = whole["version"] if whole else ""
    newest = (log.where(F.col("value").isNotNull() & (F.col("version") > first)).groupBy("value")
              .agg(F.max("version").alias("_newest")))
    current = rows.where(F.col("version") >= first).join(newest, rows[last["partition"]].cast("string") == newest["value"], "left")
    return current.where(F.col("version") == F.coalesce("_newest", F.lit(first))).select(*columns.names)
