"""Invariants: credit conserves totals, version resolution is idempotent,
and results do not depend on how Spark partitions the work."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paceworks.operators.versions import latest_version
from paceworks.plans import orders, pace, shop
from paceworks.sources.tables import read_table
from tests.conftest import data_dir

LEDGER = ("ledger string, business_date date, resort string, stay_date date, server string, "
          "profile_id bigint, market_group string, rns bigint, total_rev decimal(38,4)")
OWNERS = ("server string, profile_id bigint, segment string, master_account string, sg1 string, "
          "sic1 string, r1 decimal(7,6), sg2 string, sic2 string, r2 decimal(7,6), sg1_mg string, "
          "sic1_mg string, r1_mg decimal(7,6), sg2_mg string, sic2_mg string, r2_mg decimal(7,6)")


def _ledgers(spark, count=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        rows.append((rng.choice(["booked", "actual"]), dt.date(2024, 3, rng.randint(1, 15)), "R1",
                     dt.date(2024, 4, rng.randint(1, 30)), "S", rng.randint(1, 4), rng.choice(["G1", "G2"]),
                     rng.randint(-2, 5), Decimal(rng.randint(-50_000, 900_000)) / Decimal(100)))
    return spark.createDataFrame(rows, LEDGER)


def test_credit_conserves_totals_when_ratios_sum_to_one(spark):
    ratio = Decimal
    owners = spark.createDataFrame([
        # Made-up owner mapping: each profile once, ratios summing to 1.
        ("S", 1, "X", "ACC1", "A", "a1", ratio("0.6"), "B", "b1", ratio("0.4"),
         None, None, None, None, None, None),
        ("S", 2, "X", "ACC2", "A", "a2", None, None, None, None, None, None, None, None, None, None),
        ("S", 3, "G1", "ACC3", "A", "a3", ratio("0.5"), "B", "b3", ratio("0.5"),
         "C", "c3", ratio("0.25"), "D", "d3", ratio("0.75")),
    ], OWNERS)
    ledgers = _ledgers(spark)
    credit = pace.build_owner_credit(ledgers, owners)
    expected = ledgers.agg(F.sum("rns").alias("rns"), F.sum("total_rev").alias("rev")).collect()[0]
    got = credit.agg(F.sum("rns").alias("rns"), F.sum("total_rev").alias("rev")).collect()[0]
    assert got["rns"] == Decimal(expected["rns"])
    assert got["rev"] == expected["rev"]
    # Profile 3's rows in group G1 follow the segment owners only.
    groups = {r["sale_group"] for r in credit.filter(F.col("account") == "ACC3").collect()}
    assert {"C", "D"} <= groups


@pytest.mark.parametrize("table, build", [("raw_orders", shop.build_current_orders),
                                          ("raw_order_items", shop.build_current_items),
                                          ("raw_reservations", shop.build_current_reservations)])
def test_version_resolution_is_idempotent(spark, table, build):
    current = build(read_table(spark, data_dir("odd"), table))
    if table == "raw_reservations":
        again = latest_version(current, ["id"], ["updatedTime", "processed_date"])
    else:
        again = build(current)
    assert Counter(current.collect()) == Counter(again.collect())
    key = "id" if table == "raw_reservations" else "Id"
    assert current.count() == current.select(key).distinct().count()


@pytest.mark.parametrize("job", [pace.pace_pickup, pace.ledger_owner_credit, pace.sales_pace_wide,
                                 orders.daily_paid_order_totals])
def test_results_do_not_depend_on_partitioning(spark, job):
    source = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = Counter(job(spark, source).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = Counter(job(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few and few == many
