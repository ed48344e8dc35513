"""Tables kept by a stream: a base with one row per key, and the micro-batches since.

A batch only writes its own partition, named by its number.  Spark replays an
interrupted batch under the same number, so the replay replaces whatever the
interrupted run left and touches nothing else.

Compaction resolves base and batches to a new base and notes the last batch
that it holds.  Readers take the base and later batches only, so a batch that
is replayed after its compaction is not counted twice, and a compaction that is
stopped leaves the old base and its batches as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.sources.sinks import overwrite_table, read_stored, stored_mark

BATCH = "batch"


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store one batch's rows, replacing an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batches/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the base, if there is one, and of all batches after it."""
    batches = spark.read.parquet(f"{table_path}/batches")
    held = stored_mark(spark, f"{table_path}/base")
    if held is None:
        return batches.drop(BATCH)
    return read_stored(spark, f"{table_path}/base").unionByName(batches.where(F.col(BATCH) > held).drop(BATCH))


def compact(spark: SparkSession, table_path: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store what ``resolve`` makes of all rows as the new base, and return it.

    Run it while the stream is stopped.  Without new batches the base stays.
    """
    last = spark.read.parquet(f"{table_path}/batches").agg(F.max(BATCH)).first()[0]
    held = stored_mark(spark, f"{table_path}/base")
    if held is not None and (last is None or last <= held):
        return read_stored(spark, f"{table_path}/base")
    return overwrite_table(resolve(read_batches(spark, table_path)), f"{table_path}/base", mark=last)
