"""Text normalisation, room classes, channel and basket rules."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.rules import classify
from paceworks.functions.text import normalize_text
from paceworks.plans import reservations
from tests.conftest import data_dir

texts = st.text(alphabet=st.sampled_from(list("abcAB  \t eé́ồ-1")), max_size=20)


@settings(max_examples=200)
@given(texts)
def test_normalize_is_idempotent(value):
    once = normalize_text(value)
    assert normalize_text(once) == once


@settings(max_examples=200)
@given(texts)
def test_normalize_ignores_case_spacing_and_composition(value):
    variant = "  " + unicodedata.normalize("NFD", value.lower()).replace(" ", "  ") + "\n"
    assert normalize_text(variant) == normalize_text(value)


def test_normalize_examples():
    assert normalize_text(" villa  2-bedroom  pool ") == "VILLA 2-BEDROOM POOL"
    assert normalize_text("Hòa") == "HÒA"
    assert normalize_text(None) is None


def test_normalized_labels_match_python(spark):
    source = data_dir("odd")
    got = {r["label"]: r["normalized"] for r in reservations.normalize_text_labels(spark, source).collect()}
    table = pq.read_table(os.path.join(source, "crs_reservations.parquet"),
                          columns=["property_name", "room_type_names"]).to_pydict()
    values = {v for col in table.values() for v in col if v is not None}
    assert got == {v: normalize_text(v) for v in values}


def _room_class(name):
    t = normalize_text(name)
    if t is None:
        return "DELUXE"
    import re
    if "VILLA" in t:
        m = re.search(r"([0-9])[- ]BEDROOM", t)
        return f"VILLA {m.group(1)} BED" if m else "VILLA"
    for word, label in [("PENTHOUSE", "PENTHOUSE"), ("SUITE", "SUITE"), ("BUNGALOW", "BUNGALOW"),
                        ("FAMILY", "FAMILY"), ("STUDIO", "STUDIO"), ("TWIN", "DELUXE TWIN")]:
        if word in t:
            return label
    return "DELUXE"


def test_room_classes(spark):
    df = spark.createDataFrame([(" villa  2-bedroom  pool",), ("Grand Suite",), (None,), ("Villa garden",),
                                ("twin room",), (" villa  3-bedroom ",)], "room_type_names string")
    got = {r[0]: r[1] for r in reservations.build_room_type_classes(df).collect()}
    assert got == {" villa  2-bedroom  pool": "VILLA 2 BED", "Grand Suite": "SUITE", None: "DELUXE",
                   "Villa garden": "VILLA", "twin room": "DELUXE TWIN", " villa  3-bedroom ": "VILLA 3 BED"}
    source = data_dir("odd")
    got = {r[0]: r[1] for r in reservations.room_type_class(spark, source).collect()}
    assert got == {name: _room_class(name) for name in got}


def test_basket_rules(spark):
    df = spark.createDataFrame([("3,4,5",), ("4,5",), ("14",), ("6",), (None,)], "s string")
    got = [r[0] for r in df.select(classify(F.col("s"), labels.BASKET_RULES)).collect()]
    assert got == ["BUNDLE", "THEME_PARK", "HOTEL", None, None]


def test_channel_rule_sets_differ(spark):
    df = spark.createDataFrame([("DIDA TRAVEL",), ("ECOM - B2B",), ("OTA - X",), ("ota - x",), (None,)], "c string")
    row = [r[0] for r in df.select(reservations.reservation_channel(F.col("c"))).collect()]
    dim = [r[0] for r in df.select(reservations.dimension_channel(F.col("c"))).collect()]
    assert row == ["TA", "WEBSITE/APP", "OTAs", "TA", "TA"]
    assert dim == ["TA", "BTB", "OTAs", "TA", "TA"]


def test_lead_time_quantiles_within_one_percent(spark):
    source = data_dir("sf0.01")
    got = {r["property_code"]: r for r in reservations.booking_lead_time_quantiles(spark, source).collect()}
    crs = spark.read.parquet(os.path.join(source, "crs_reservations.parquet"))
    lead = (crs.filter((F.col("status") != "Cancelled") & F.col("property_code").isNotNull()
                       & F.col("booking_date").isNotNull() & F.col("arrival_date").isNotNull())
            .select("property_code", F.datediff(F.to_date("arrival_date"), F.to_date("booking_date")).alias("d"))
            .toPandas())
    assert set(got) == set(lead["property_code"])
    for code, group in lead.groupby("property_code"):
        values = sorted(group["d"])
        n = len(values)
        assert got[code]["reservations"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[code][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (code, col)


def test_room_packages_cover_every_plan_and_room(spark):
    source = data_dir("odd")
    out = reservations.room_package_dimension(spark, source)
    scope = reservations.build_in_scope(spark.read.parquet(os.path.join(source, "crs_reservations.parquet")))
    known = scope.where(reservations.canonical_property(F.col("property_name")).isNotNull())
    pairs = known.select("rate_plan_codes", "room_type_codes").distinct()
    assert out.select("rate_plan_codes", "room_type_codes").distinct().count() == pairs.count()
    assert out.select("rate_plan_codes", "room_type_codes").exceptAll(pairs).count() == 0
