"""Revenue lines on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paceworks.plans import links as links_plan
from paceworks.plans import revenue
from paceworks.sources.schemas import SCHEMAS

NOON = dt.datetime(2024, 3, 5, 12)


def _rows(spark, table: str, *rows: dict):
    """Rows of a source table; columns that are not given are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_tour_charges_are_split_over_the_groups_of_an_order(spark):
    line = {"OrderCode": "A", "CreatedDate": NOON, "PaymentStatus": 2, "OrderItemType": 2, "surcharge": Decimal(10),
            "TotalAmount": Decimal(300), "Channel": 1, "checkcode": "x"}
    lines = _rows(spark, "sales_lines",
                  line | {"groupname": "Golf away", "ticketcode": "T1", "ticketprice": Decimal(100)},
                  line | {"groupname": "Golf away", "ticketcode": "T1", "ticketprice": Decimal(100)},
                  line | {"skuname": "beach express combo", "ticketcode": "T2", "ticketprice": Decimal(190)},
                  line | {"PaymentStatus": 1, "groupname": "unpaid", "ticketprice": Decimal(5)})
    got = revenue.build_tour_revenue(lines, _rows(spark, "tickets")).collect()
    assert sorted((row["groupname"], row["totalamount"]) for row in got) == [
        ("COMBO PQE", 195.0), ("GOLF AWAY RETREAT", 105.0)]


def test_newest_ticket_names_stay_and_missing_names_are_null(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    tickets = _rows(spark, "tickets",
                    {"ticket_id": 1, "Code": "A", "IsAvailable": 1, "CreatedDate": old, "property_name": "P", "name_created": old},
                    {"ticket_id": 1, "Code": "A", "IsAvailable": 1, "CreatedDate": old, "property_name": "Q", "name_created": new},
                    {"ticket_id": 2, "Code": "B", "IsAvailable": 1, "CreatedDate": old},
                    {"ticket_id": 3, "Code": "C", "IsAvailable": 0, "CreatedDate": old, "property_name": "R", "name_created": old})
    got = revenue.build_ticket_names(tickets).collect()
    assert {tuple(row) for row in got} == {("A", "Q"), ("B", None)}


def test_round_trip_route_needs_a_home_and_a_destination(spark):
    leg = {"OrderCode": "A", "CreatedDate": NOON, "PaymentStatus": 2, "OrderItemType": 3}
    lines = _rows(spark, "sales_lines",
                  leg | {"leg_no": 2, "startpoint": "Son Thuy", "endpoint": "Northwick"},
                  leg | {"leg_no": 1, "startpoint": "Northwick", "endpoint": "Sơn Thủy"},
                  leg | {"OrderCode": "B", "leg_no": 1, "startpoint": "Kitefield", "endpoint": "nowhere"})
    got = {row["ordercode"]: (row["route"], row["return_route"], row["destination"])
           for row in revenue.build_flight_routes(lines).collect()}
    assert got == {"A": ("NW-ST", "ST-NW", "Sơn Thủy"), "B": (None, None, None)}


def test_reservation_references_lead_to_orders(spark):
    links = _rows(spark, "booking_links",
                  {"id": "1", "reservation_reference_id": "ODR-1/7"},
                  {"id": "2", "reservation_reference_id": "web, ODR-2/7"},
                  {"id": "3", "reservation_reference_id": "web, ODR-3"},
                  {"id": "4", "reservation_reference_id": " / ODR-C9"},
                  {"id": "5", "reservation_reference_id": "other/1"},
                  {"reservation_id": "ABC", "opera_confirmation_number": "ODR-C9"})
    items = _rows(spark, "raw_order_items", {"ProductVariantId": "abc", "OrderId": "o"})
    orders = _rows(spark, "raw_orders", {"Id": "o", "OrderCode": "ODR-4"})
    got = links_plan.build_reservation_links(links, items, orders).collect()
    assert {tuple(row) for row in got} == {("1", "ODR-1"), ("2", "ODR-2"), ("4", "ODR-4")}


def test_an_order_amount_appears_once_in_hotel_revenue(spark):
    report = spark.createDataFrame(
        [("o", NOON, 2, "c", "s", 1, None, 50, None, "H2", "KR", "P"), ("o", NOON, 2, "c", "s", 1, None, 50, None, "H1", "VN", "P"),
         ("staff", NOON, 2, "c", "s", 1, None, 70, None, "H1", "VN", "S")],
        "Id string, CreatedDate timestamp, PaymentStatus bigint, OrderCode string, SaleChannel string, Channel bigint, "
        "MembershipCode string, TotalAmount int, CouponValue decimal(20,4), HotelName string, Nationality string, "
        "RatePlanCode string")
    sheets = _rows(spark, "mapping_sheets", {"rate_plan_code": "P", "group_code": "FLEX"},
                   {"rate_plan_code": "P", "group_code": "ADV"}, {"rate_plan_code": "S", "group_code": "STAFF"})
    got = revenue.build_hotel_revenue(report, sheets).collect()
    assert [(row["order_id"], row["groupname"], row["hotelname"], row["totalamount"]) for row in got] == [
        ("o", "FLEX", "H1", 50.0)]


def test_orders_are_corrected_before_aliases_and_known_names(spark):
    # Made-up names: "Hafen" is a foreign spelling, and order A really belongs to it.
    sales = spark.createDataFrame(
        [("A", "Teal Harbour Hotel"), ("B", "Teal Harbour Hotel"), ("C", "Hafen"), ("D", "Teal Harbour Hotel"),
         ("E", "Unlisted Inn"), (None, None)], "ordercode string, hotelname string")
    corrections = spark.createDataFrame([("A", "Hafen"), ("D", None)], "ordercode string, hotelname string")
    aliases = spark.createDataFrame([("Hafen", "Moonwater Bay"), ("Gone", None)], "alias string, hotelname string")
    known = {row[0]: row[1] for row in revenue.reported_property(
        spark.createDataFrame([(n, n) for n in ("Teal Harbour Hotel", "Moonwater Bay")], "ordercode string, hotelname string")
    ).collect()}
    got = {row["ordercode"]: row["hotelname"] for row in revenue.reported_property(sales, corrections, aliases).collect()}
    assert got == {"A": known["Moonwater Bay"], "B": known["Teal Harbour Hotel"], "C": known["Moonwater Bay"],
                   "D": revenue.ALL_PROPERTIES, "E": "Unlisted Inn", None: revenue.ALL_PROPERTIES}
    # With the steps the other way round, order A would keep the alias that its correction names.
    swapped = revenue.reported_property(revenue.reported_property(sales, aliases=aliases), corrections)
    assert {row["ordercode"]: row["hotelname"] for row in swapped.collect()}["A"] == "Hafen"


def test_bundles_keep_the_full_amount_per_hotel_and_campaign(spark):
    line = {"OrderCode": "A", "CreatedDate": NOON, "PaymentStatus": 2, "Channel": 1, "TotalAmount": Decimal(50)}
    lines = _rows(spark, "sales_lines",
                  line | {"rateplanname": "Flash Sale FESTIVE", "hotelname": "X"}, line | {"rateplanname": "", "hotelname": "X"},
                  line | {"rateplanname": "", "hotelname": "X"}, line | {"rateplanname": "GÓI FAMILY", "hotelname": "Y"},
                  line | {"rateplanname": None, "hotelname": "Z"}, line | {"rateplanname": "", "CreatedDate": dt.datetime(2022, 12, 31, 16)},
                  line | {"rateplanname": "", "PaymentStatus": 1, "hotelname": "W"})
    got = revenue.build_bundle_revenue(lines).collect()
    assert sorted((row["hotelname"], row["groupname"] or "", row["totalamount"]) for row in got) == [
        ("X", "", 50.0), ("X", "FESTIVE", 50.0), ("Y", "GÓI GIA ĐÌNH", 50.0)]


def test_programme_sales_repeat_for_every_programme_of_a_plan(spark):
    stay = {"status": "Confirmed", "organization": "Group", "booking_date": NOON, "rate_plan_codes": "P", "Total": Decimal(7),
            "room_confirmation_number": "R1"}
    stays = _rows(spark, "crs_reservations", stay, stay, stay | {"status": "Cancelled"}, stay | {"organization": None},
                  stay | {"organization": "Northwind Hotels"}, stay | {"rate_plan_codes": "Q"})
    sheets = _rows(spark, "mapping_sheets", {"rate_plan_code": "P", "group_code": "STAFF"},
                   {"rate_plan_code": "P", "group_code": "AFF"}, {"rate_plan_code": "Q", "group_code": "SUMMER"})
    got = revenue.build_programme_revenue(stays, sheets).collect()
    assert sorted((row["ordercode"], row["groupname"], row["totalamount"]) for row in got) == [("R1", "AFF", 7.0), ("R1", "STAFF", 7.0)]


def test_attainment_counts_equal_orders_apart_and_spellings_once(spark):
    targets = _rows(spark, "mapping_sheets",
                    {"month": dt.date(2024, 3, 1), "hotel": "Teal Harbour Hotel", "module": "HOTEL", "kpi": Decimal(100)},
                    {"month": dt.date(2024, 3, 1), "hotel": "Teal Harbour Hotel", "module": "BUNDLE", "kpi": Decimal(0)},
                    {"month": dt.date(2024, 3, 1), "hotel": None, "module": "HOTEL", "kpi": None}, {"hotel": "Teal Harbour Hotel"})
    day = dt.date(2024, 3, 5)
    sales = spark.createDataFrame(
        [(day, "O", 30.0, None, "Teal Harbour Hotel", "HOTEL", "1"), (day, "O", 30.0, None, "Teal Harbour Hotel", "HOTEL", "2"),
         (day, "B", 9.0, "X", "Teal Harbour Hotel", "BUNDLE", None), (day, "B", 9.0, "Y", "The Teal Harbour Hotel", "BUNDLE", None)],
        "bookingdate date, ordercode string, totalamount double, groupname string, hotelname string, system string, order_id string")
    got = revenue.build_target_attainment(targets, sales).collect()
    assert sorted((row["module"], row["revenue"], row["attainment"] or -1) for row in got) == [
        ("BUNDLE", 9.0, -1), ("HOTEL", 0.0, -1), ("HOTEL", 60.0, 0.6)]


def test_sales_get_the_nations_of_their_orders_guests(spark):
    sales = spark.createDataFrame([(NOON.date(), "A", None), (NOON.date(), "B", "KR"), (NOON.date(), "C", None)],
                                  "bookingdate date, ordercode string, nationality string").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in ("salechannel", "channel", "membershipcode", "groupname", "hotelname", "system")],
        "1.0d totalamount", "0 couponvalue")
    orders = _rows(spark, "raw_orders", {"Id": "1", "OrderCode": "A"}, {"Id": "1", "OrderCode": "A"}, {"Id": "2", "OrderCode": "B"})
    guests = _rows(spark, "booking_links", *[{"system_id": f"{kind} ## {order}", "valid_nationality": nation} for kind, order, nation in (
        ("GUEST", 1, "VN"), ("GUEST", 1, "FR"), ("GUEST", 1, "FR"), ("STAFF", 1, "US"), ("GUEST", 2, "VN"))])
    sheets = _rows(spark, "mapping_sheets", {"nation_code": "VN", "short_nation": "01. VN", "nationality": "Viet Nam"},
                   {"nation_code": "KR", "short_nation": "04. Hàn"})
    got = revenue.build_revenue_tracking(sales, guests, orders, sheets).collect()
    assert sorted((row["ordercode"], row["nationality"] or "", row["short_nation"], row["hotelname"]) for row in got) == [
        ("A", "FR", "Others", "All properties"), ("A", "VN", "Vietnam", "All properties"),
        ("B", "KR", "Korea", "All properties"), ("C", "", "Others", "All properties")]
