"""The streams survive restarts, late and repeated files, and end equal to
the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paceworks.plans import shop
from paceworks.sources.sinks import read_stored
from paceworks.streaming import batches, orders, postings
from tests.conftest import data_dir


def _split(source: str, name: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, rows dealt round-robin in reverse
    order so later files hold older rows; return the file names in order."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    rows = table.num_rows
    names = []
    for p in range(parts):
        idx = [i for i in range(rows - 1, -1, -1) if i % parts == p]
        path = os.path.join(folder, f"{name}-{p:03d}.parquet")
        pq.write_table(table.take(idx), path)
        names.append(path)
    return names


def _move_in(paths, inbox):
    for path in paths:
        os.replace(path, os.path.join(inbox, os.path.basename(path)))


def test_order_stream_with_restart_equals_batch(spark, scratch):
    source = data_dir("odd")
    staged, inbox = os.path.join(scratch, "staged"), os.path.join(scratch, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split(source, "raw_orders", staged, 5)
    # A repeated file: the same versions delivered again later.
    repeat = os.path.join(staged, "raw_orders-999.parquet")
    pq.write_table(pq.read_table(files[0]), repeat)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    _move_in(files[:2], inbox)
    orders.start_order_versions(spark, inbox, table, checkpoint, files_per_batch=1).awaitTermination()
    _move_in(files[2:] + [repeat], inbox)
    orders.start_order_versions(spark, inbox, table, checkpoint, files_per_batch=2).awaitTermination()

    got = orders.read_current_orders(spark, table).select(*orders.ORDER_STREAM_COLUMNS)
    want = shop.latest_order_version(spark, source).select(*orders.ORDER_STREAM_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_postings_stream_with_restart_equals_batch(spark, scratch):
    source = data_dir("odd")
    staged, inbox = os.path.join(scratch, "staged"), os.path.join(scratch, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split(source, "ledger_postings", staged, 4)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    _move_in(files[:1], inbox)
    postings.start_daily_postings(spark, inbox, table, checkpoint).awaitTermination()
    _move_in(files[1:3], inbox)
    postings.start_daily_postings(spark, inbox, table, checkpoint, files_per_batch=1).awaitTermination()
    # A restart with nothing new changes nothing.
    postings.start_daily_postings(spark, inbox, table, checkpoint).awaitTermination()
    _move_in(files[3:], inbox)
    postings.start_daily_postings(spark, inbox, table, checkpoint).awaitTermination()

    got = postings.read_daily_postings(spark, table)
    want = (spark.read.parquet(os.path.join(source, "ledger_postings.parquet"))
            .groupBy("trx_date", "resort")
            .agg(F.sum("net_amount").cast("decimal(38,4)").alias("net_amount"),
                 F.count(F.lit(1)).alias("postings")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_folders_and_keep_sources_apart(spark, scratch):
    for part, source in enumerate(("odd", "sf0.001")):
        folder = os.path.join(scratch, str(part))
        for name in ("raw_orders", "ledger_postings"):
            spark.read.parquet(os.path.join(data_dir(source), f"{name}.parquet")).repartition(3).write.parquet(
                os.path.join(folder, f"{name}.parquet"))
        got = orders.order_versions_stream(spark, folder)
        want = shop.latest_order_version(spark, folder).select(*orders.ORDER_STREAM_COLUMNS)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        rows = spark.read.parquet(os.path.join(folder, "ledger_postings.parquet"))
        assert postings.ledger_postings_stream(spark, folder).agg(F.sum("postings")).first()[0] == rows.count()


def test_replayed_batch_replaces_only_its_own_rows(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    second = spark.createDataFrame([(3, "c")], "key int, value string")
    batches.write_batch(first, scratch, 0)
    batches.write_batch(second.limit(0), scratch, 1)  # what an interrupted run may leave
    batches.write_batch(second, scratch, 1)
    batches.write_batch(second, scratch, 1)
    rows = batches.read_batches(spark, scratch).select("key", "value").collect()
    assert sorted(map(tuple, rows)) == [(1, "a"), (2, "b"), (3, "c")]


def test_compaction_stores_one_row_per_key_and_ignores_replays(spark, scratch):
    def newest(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"), F.sum("n").alias("n"))

    def batch(*rows):
        return spark.createDataFrame(rows, "key int, value string, n bigint")

    def stored():
        return sorted(map(tuple, read_stored(spark, f"{scratch}/base").collect()))

    batches.write_batch(batch((1, "a", 1), (2, "b", 1)), scratch, 0)
    batches.write_batch(batch((1, "c", 1)), scratch, 1)
    batches.compact(spark, scratch, newest)
    assert stored() == [(1, "c", 2), (2, "b", 1)]
    batches.write_batch(batch((1, "c", 1)), scratch, 1)  # replayed after its compaction
    batches.write_batch(batch((2, "d", 5)), scratch, 2)
    # A compaction that is stopped leaves rows without a line in the log.
    batch((9, "x", 9)).write.parquet(f"{scratch}/base/data/version=000000002-killed")
    for _ in range(2):
        assert sorted(map(tuple, newest(batches.read_batches(spark, scratch)).collect())) == [(1, "c", 2), (2, "d", 6)]
        batches.compact(spark, scratch, newest)
        assert stored() == [(1, "c", 2), (2, "d", 6)]
