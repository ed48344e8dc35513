"""Daily posted revenue per resort maintained from a stream of postings.

Back-dated corrections can arrive any time later, so no watermark closes a
day.  Each micro-batch stores its own sums per posting date and resort, and
reading the table adds up all batches.  A replayed batch replaces its own
sums, so a stop at any point neither loses nor repeats a posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceworks.session import source_job_dir
from paceworks.sources.schemas import SCHEMAS
from paceworks.streaming.batches import compact, read_batches, write_batch

DAILY_KEYS = ["trx_date", "resort"]


def _daily(rows: DataFrame, postings: str) -> DataFrame:
    """Sums per posting date and resort; ``postings`` is the expression that counts rows."""
    return rows.groupBy(*DAILY_KEYS).agg(F.sum("net_amount").cast("decimal(38,4)").alias("net_amount"),
                                         F.expr(postings).alias("postings"))


def start_daily_postings(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the posting files of ``source_dir``, to the end of what is available.

    They may be single files or folders of part files whose names start with
    ``ledger_postings``.
    """
    reader = spark.readStream.schema(SCHEMAS["ledger_postings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(f"{source_dir}/ledger_postings*.parquet")

    def add_up(batch: DataFrame, batch_id: int) -> None:
        write_batch(_daily(batch, "count(*)"), table_path, batch_id)

    return (arriving.writeStream.foreachBatch(add_up)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def _total(rows: DataFrame) -> DataFrame:
    return _daily(rows, "sum(postings)")


def read_daily_postings(spark: SparkSession, table_path: str) -> DataFrame:
    """Posted revenue and number of postings per date and resort, also between compactions."""
    return _total(read_batches(spark, table_path))


def ledger_postings_stream(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the postings stream to the end of the available files and return
    the daily table."""
    root = target or source_job_dir(spark, "ledger_postings_stream", source_dir)
    start_daily_postings(spark, source_dir, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return compact(spark, f"{root}/table", _total)
