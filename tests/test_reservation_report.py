"""The enriched reservation report on a few made-up reservations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paceworks.plans import reservations
from paceworks.sources.schemas import SCHEMAS

T = dt.datetime


def _reservations(spark, rows):
    schema = SCHEMAS["crs_reservations"]
    base = {f.name: None for f in schema.fields}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in schema.fields) for r in rows], schema)


def test_report_rows(spark):
    # Made-up reservations for the test.
    kept = {"id": "A", "organization": "Group", "status": "Confirmed", "property_code": "TLH",
            "property_name": "Teal Harbor Hotel", "room_type_codes": "DLX", "room_type_names": "Deluxe KING",
            "distribution_channel": "GDS", "rate_plan_names": "Bed and Breakfast", "Nationality": "vi",
            "booking_date": T(2024, 5, 1, 20, 0), "arrival_date": T(2024, 6, 1, 7, 0),
            "departure_date": T(2024, 6, 4, 5, 0)}
    rows = [
        kept, dict(kept),                                                   # an exact copy
        {**kept, "id": "B", "property_name": "Northwind Teal Harbour Hotel"},  # partner property
        {**kept, "id": "C", "room_type_codes": "PM"},                        # pseudo room type
        {**kept, "id": "D", "property_name": "Unknown Lodge"},               # no canonical rule
    ]
    property_map = spark.createDataFrame(
        [("TLH", "Teal Harbour Hotel & Convention"), ("TLH", "Teal Harbour Hotel"), (None, "Closed Inn")],
        "property_code string, full_name string")
    nothing = spark.createDataFrame([], SCHEMAS["mapping_sheets"]), spark.createDataFrame([], "id string, order_code string")
    out = reservations.build_reservation_report(_reservations(spark, rows), property_map, *nothing).collect()
    assert len(out) == 1
    r = out[0]
    assert r["property"] == "TLH" and r["property_name"] == "Teal Harbour Hotel"
    assert r["booking_date"] == dt.date(2024, 5, 2)            # 20:00 UTC is the next local day
    assert (r["arrival_date"], r["departure_date"], r["room_nights"]) == (dt.date(2024, 6, 1), dt.date(2024, 6, 4), 3)
    assert r["channel_group"] == "GDS" and r["room_package"] is None and r["order_code"] is None
    assert r["room_type"] == "deluxe king" and r["nationality"] == "VN"


def _sheets(spark, rows):
    schema = SCHEMAS["mapping_sheets"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_lookups_that_list_a_key_more_than_once(spark):
    # Made-up reservations: A has two shop orders, and plan P1 belongs to two programmes.
    stay = {"organization": "Group", "property_name": "Teal Harbour Hotel", "room_type_codes": "DLX", "Nationality": "vi",
            "booking_date": T(2024, 5, 1)}
    stays = _reservations(spark, [stay | {"id": "A", "rate_plan_codes": "P1"}, stay | {"id": "B", "rate_plan_codes": "P2"},
                                  stay | {"id": "C", "rate_plan_codes": "P3", "Nationality": None},
                                  stay | {"id": "D", "rate_plan_codes": "gone"}])
    sheets = _sheets(spark, [
        {"rate_plan_code": "P1", "group_code": "SUMMER", "room_package": "Breakfast"},
        {"rate_plan_code": "P1", "group_code": "STAFF", "room_package": "Breakfast"},
        {"rate_plan_code": "P2", "room_package": "Full Board", "property_name": "Teal Harbour Hotel"},
        {"rate_plan_code": "P2", "room_package": "Room Only", "property_name": "Moonwater Bay"},
        {"rate_plan_code": "P3", "room_package": "Full Board"}, {"rate_plan_code": "P3", "room_package": "Room Only"},
        {"nation_code": "VN", "nationality": "Viet Nam", "nation_group": "Home"}])
    links = spark.createDataFrame([("A", "ODR-1"), ("A", "ODR-2"), ("A", "ODR-2"), ("X", "ODR-3")], "id string, order_code string")
    property_map = spark.createDataFrame([], "property_code string, full_name string")
    out = reservations.build_reservation_report(stays, property_map, sheets, links, {"P2": "FREE ENTRY", "gone": "NEVER"}).collect()
    got = {(row["rate_plan_codes"], row["room_package"], row["order_code"], row["programme"], row["nation_group"]) for row in out}
    assert got == {
        *(("P1", "Breakfast", order, group, "Home") for order in ("ODR-1", "ODR-2") for group in ("SUMMER", "STAFF")),
        ("P2", "Full Board", None, "FREE ENTRY", "Home"),   # the package of the reservation's own property
        ("P3", None, None, None, None),                      # two packages and no property: unknown
        ("gone", None, None, None, "Home")}                  # overrides need a code that the sheet lists
    assert len(out) == len(got)


def test_countries_go_to_a_bloc_and_then_to_a_market(spark):
    rows = spark.createDataFrame([("US",), ("AU",), ("Korea",), ("FR",), (None,)], "c string")
    assert [row[0] for row in rows.select(reservations.country_market(F.col("c"))).collect()] == [
        "USA-Canada-Aus", "USA-Canada-Aus", "South Korea", None, None]
