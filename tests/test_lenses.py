"""Pace positions through lenses, on small hand-made ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from paceworks.plans import pace
from paceworks.sources.schemas import SCHEMAS

D = dt.date
SCHEMA = "ledger string, business_date date, stay_date date, resort string, rns decimal(38,10), total_rev decimal(38,10)"


def _facts(spark, rows):
    return spark.createDataFrame(
        [(ledger, known, stay, "R1", Decimal(1), Decimal(rev)) for ledger, known, stay, rev in rows], SCHEMA)


def _booked(df):
    return df.withColumn("ledger", F.lit("booked"))


def test_drop_zero_rows_keeps_null_revenue(spark):
    cols = ["business_date", "resort", "stay_date", "server", "profile_id", "market_group", "rns", "total_rev"]
    schema = ("business_date date, resort string, stay_date date, server string, profile_id bigint, "
              "market_group string, rns bigint, total_rev decimal(38,4)")
    booked = spark.createDataFrame([
        (D(2024, 3, 15), "R1", D(2024, 3, 20), "S", 1, "G", 0, Decimal(0)),
        (D(2024, 3, 15), "R1", D(2024, 3, 21), "S", 1, "G", 0, None),
    ], schema)
    owners = spark.createDataFrame([], "server string, profile_id bigint, segment string, master_account string, "
                                   "sg1 string, sic1 string, r1 decimal(7,6), sg2 string, sic2 string, "
                                   "r2 decimal(7,6), sg1_mg string, sic1_mg string, r1_mg decimal(7,6), "
                                   "sg2_mg string, sic2_mg string, r2_mg decimal(7,6)")
    out = pace.build_owner_credit(_booked(booked.select(*cols)), owners).collect()
    assert [r["stay_date"] for r in out] == [D(2024, 3, 21)]
    assert out[0]["account"] == "NO PROFILE" and out[0]["sale_group"] == "NO SIC" and out[0]["sic"] == "NO-SIC"


def test_credit_split_and_repeated_mapping(spark):
    schema = ("business_date date, resort string, stay_date date, server string, profile_id bigint, "
              "market_group string, rns bigint, total_rev decimal(38,4)")
    booked = spark.createDataFrame([(D(2024, 3, 15), "R1", D(2024, 3, 20), "S", 7, "G", 1, Decimal(100))], schema)
    owner_schema = ("server string, profile_id bigint, segment string, master_account string, sg1 string, "
                    "sic1 string, r1 decimal(7,6), sg2 string, sic2 string, r2 decimal(7,6), sg1_mg string, "
                    "sic1_mg string, r1_mg decimal(7,6), sg2_mg string, sic2_mg string, r2_mg decimal(7,6)")
    split = spark.createDataFrame([("S", 7, "X", "A", "G1", "P1", Decimal("0.7"), "G2", "P2", Decimal("0.3"),
                                    None, None, None, None, None, None)], owner_schema)
    out = {r["sale_group"]: r["total_rev"] for r in pace.build_owner_credit(_booked(booked), split).collect()}
    assert out == {"G1": Decimal(70), "G2": Decimal(30)}
    no_ratio = spark.createDataFrame([("S", 7, "X", "A", "G1", "P1", Decimal("0.7"), "G2", "P2", None,
                                       None, None, None, None, None, None)], owner_schema)
    out = {r["sale_group"]: r["total_rev"] for r in pace.build_owner_credit(_booked(booked), no_ratio).collect()}
    assert out == {"G1": Decimal(70), "G2": None}
    # Two mapping rows for the profile, each with ratio 1: the revenue counts twice.
    twice = spark.createDataFrame([("S", 7, s, "A", "G1", "P1", Decimal(1), None, None, None,
                                    None, None, None, None, None, None) for s in ("X", "Y")], owner_schema)
    out = pace.build_owner_credit(_booked(booked), twice).collect()
    assert [r["total_rev"] for r in out] == [Decimal(200)]


def _odd_sources(spark):
    """Snapshots with missing keys, a repeated row, and revenue that cancels within a day or over two."""
    known, first, second = D(2025, 6, 15), D(2025, 7, 1), D(2025, 7, 2)
    rows = [
        (known, first, "R1", "M", "C", 7, None, 1, Decimal(10)),
        (known, first, "R1", "M", "C", 7, None, 1, Decimal(10)),
        (known, second, "R1", None, None, None, None, 2, Decimal(5)),
        (known, first, None, "M", "C", 7, None, 1, Decimal(3)),
        (known, first, "R2", "M", "C", 7, None, 0, Decimal(4)),
        (known, first, "R2", "M", "C", 7, None, 0, Decimal(-4)),
        (known, first, "R3", "M", "C", 7, None, 0, Decimal(4)),
        (known, second, "R3", "M", "C", 7, None, 0, Decimal(-4)),
        (known, first, "R4", "M", "C", 8, None, None, None),
    ]
    properties = [("R1", "S1"), ("R1", "S2"), ("R2", "S1"), ("R3", None)]
    owners = [("S1", 7, "A"), ("S2", 7, "B")]

    def table(name, columns, rows):
        stated = [dict(zip(columns, row)) for row in rows]
        return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in stated], SCHEMAS[name])

    return {
        "booked_snapshots": table("booked_snapshots", ["business_date", "considered_date", "resort", "market_code", "rate_code",
                                                       "agent_id", "company_id", "stay_rooms", "total_revenue"], rows),
        "stay_stats": table("stay_stats", [], []), "ledger_postings": table("ledger_postings", [], []),
        "market_segments": table("market_segments", [], []), "rate_commissions": table("rate_commissions", [], []),
        "property_map": table("property_map", ["property_code", "opera_server"], properties),
        "profile_owners": table("profile_owners", ["server", "profile_id", "master_account"], owners)}
