"""Current shop orders maintained from a stream of raw order versions.

Version files may arrive in any order and split into any batches.  Each
micro-batch stores the newest version per order among its own rows.  Reading
and compacting the table apply the same rule to all batches.  The rule does not depend on
order and ignores repeats, so late versions, repeated versions and a batch
replayed after a stop all give what one uninterrupted run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceworks.plans.shop import build_current_orders
from paceworks.session import source_job_dir
from paceworks.sources.schemas import SCHEMAS
from paceworks.streaming.batches import compact, read_batches, write_batch

ORDER_STREAM_COLUMNS = ["Id", "modifiedDate", "processed_date", "OrderCode", "PaymentStatus",
                        "TotalPayment"]


def start_order_versions(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the raw order files of ``source_dir``.

    They may be single files or folders of part files whose names start with
    ``raw_orders``.  The stream processes what is available and stops; starting
    it again with the same ``checkpoint`` picks up only new files.
    """
    reader = spark.readStream.schema(SCHEMAS["raw_orders"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    versions = reader.parquet(f"{source_dir}/raw_orders*.parquet")

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        write_batch(build_current_orders(batch), table_path, batch_id)

    return (versions.writeStream.foreachBatch(keep_newest)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of each order, also between compactions."""
    return build_current_orders(read_batches(spark, table_path))


def order_versions_stream(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the order-version stream to the end of the available files, and
    return the current orders, stored with one row for each."""
    root = target or source_job_dir(spark, "order_versions_stream", source_dir)
    start_order_versions(spark, source_dir, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return compact(spark, f"{root}/table", build_current_orders).select(*ORDER_STREAM_COLUMNS)
