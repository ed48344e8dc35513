"""The payment history of orders, loaded in parts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paceworks.plans import history
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_and_repeated_loads_end_like_one_load(spark, scratch):
    versions = spark.read.parquet(os.path.join(data_dir("odd"), "raw_orders.parquet"))
    late = F.dayofmonth("processed_date") % 2 == 0
    whole = _rows(history.load_order_versions(versions, f"{scratch}/whole"))
    history.load_order_versions(versions.where(~late), f"{scratch}/parts")
    assert _rows(history.load_order_versions(versions.where(late), f"{scratch}/parts")) == whole
    assert _rows(history.load_order_versions(versions.where(~late), f"{scratch}/parts")) == whole


def test_a_late_version_splits_a_period(spark, scratch):
    schema = "Id string, modifiedDate timestamp, CreatedDate timestamp, processed_date timestamp, PaymentStatus bigint, " \
             "Status bigint, TotalPayment decimal(20,4)"

    def load(*rows):
        found = history.load_order_versions(
            spark.createDataFrame([("A", None, None, None, status, None, None) for _, status in rows], schema).withColumn(
                "modifiedDate", F.element_at(F.array(*[F.lit(f"2024-01-0{day}").cast("timestamp") for day, _ in rows]), F.lit(1))),
            scratch)
        return [(row["valid_from"].day, row["valid_to"] and row["valid_to"].day, row["PaymentStatus"])
                for row in found.orderBy("valid_from").collect()]

    assert load((1, 1)) == [(1, None, 1)]
    assert load((5, 1)) == [(1, None, 1)]
    assert load((3, 2)) == [(1, 3, 1), (3, 5, 2), (5, None, 1)]
