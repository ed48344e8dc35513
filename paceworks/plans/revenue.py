"""Revenue over all lines of business, and the targets set for it.

Tours, flight-and-hotel bundles, hotel orders and programme bookings each
give sales lines of one shape (``SALES_LINE``).  ``revenue_tracking`` appends
them and adds nationality, market and property.  The mapping sheets have a
fixed size, so their joins are broadcast by Spark's size check.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.dates import local_date, utc_date
from paceworks.functions.json import GUEST_PROFILE, NIGHTLY_RATE, json_array, json_text_field
from paceworks.functions.text import full_name
from paceworks.operators.lookups import replaced
from paceworks.operators.versions import keep_group_max, keep_last_change_day
from paceworks.plans.hotel import build_markup_totals
from paceworks.plans.orders import order_channel
from paceworks.plans.reservations import canonical_property, region
from paceworks.plans.shop import build_current_items, build_current_orders, build_current_reservations
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_table
from paceworks.sources.tables import read_table

FIRST_DAY = "2023-01-01"
FLIGHT_ITEM, TOUR_ITEM = 3, 2
#: Staff and affiliate programmes, which are no hotel campaigns.
PROGRAMMES = ("TABS", "STAFF", "AFF")
#: Bundle campaigns by a text of the lower-cased rate plan name; the first found counts.
BUNDLE_CAMPAIGNS = (("festive", "FESTIVE"), ("theo mùa", "KHUYẾN MÃI THEO MÙA"), ("ưu đãi đặt sớm", "ƯU ĐÃI ĐẶT SỚM"),
                    ("flash sale", "FLASH SALE"), ("gói family", "GÓI GIA ĐÌNH"))
#: Airport codes by a text of the lower-cased airport name, with and without accents.
AIRPORTS = (("northwick", "NW"), ("kitefield", "KF"), ("hải lam", "HL"), ("hai lam", "HL"), ("sơn thủy", "ST"),
            ("son thuy", "ST"), ("bến mây", "BM"), ("ben may", "BM"), ("đồi cát", "DC"), ("doi cat", "DC"))
HOME_AIRPORTS = ("NW", "KF")
AIRPORT_DESTINATIONS = {"HL": "Hải Lam", "ST": "Sơn Thủy", "BM": "Bến Mây", "DC": "Đồi Cát"}
#: Reporting markets by the sheet's short nation.
MARKETS = {"01. VN": "Vietnam", "04. Hàn": "Korea", "08. Úc&Nz": "Úc/Mỹ/Canada/Nz", "09. Mỹ&Canada": "Úc/Mỹ/Canada/Nz"}
OTHER_MARKETS = "Others"
ALL_PROPERTIES = "All properties"
SALES_LINE = ["bookingdate", "ordercode", "salechannel", "channel", "membershipcode", "totalamount", "couponvalue",
              "groupname", "hotelname", "system", "nationality"]


def _first_found(text: Column, pairs: tuple[tuple[str, str], ...]) -> Column:
    """The label of the first text that ``text`` contains; NULL if none."""
    return F.coalesce(*[F.when(text.contains(part), F.lit(label)) for part, label in pairs])


def _local(instant: str) -> Column:
    return local_date(F.col(instant), labels.LOCAL_ZONE)


def _no_text() -> Column:
    return F.lit(None).cast("string")


def build_ticket_names(tickets: DataFrame) -> DataFrame:
    """Newest property names behind each available ticket code; NULL where a ticket has none."""
    available = tickets.where((F.col("IsAvailable") == 1) & F.col("Code").isNotNull())
    kept = keep_last_change_day(available, ["Code"], _local("ModifiedDate"), _local("CreatedDate"))
    named = keep_group_max(tickets.where(F.col("name_created").isNotNull()), ["ticket_id"], _local("name_created"))
    names = named.select("ticket_id", F.col("property_name").alias("hotelname")).distinct()
    return (kept.select("ticket_id", F.col("Code").alias("ticketcode")).distinct()
            .join(names, "ticket_id", "left").select("ticketcode", "hotelname").distinct())


def build_tour_revenue(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Paid tours per order, property and product; an order's charges are split over its groups."""
    group = F.upper(F.coalesce("groupname", "skuname"))
    heads = ["bookingdate", "OrderCode", "SaleChannel", "channel_label", "MembershipCode", "surcharge",
             "totalchangeratecode", "CouponValue", "TotalAmount", "product"]
    sold = (lines.where((F.col("PaymentStatus") == labels.PAID_STATUS) & (F.col("OrderItemType") == TOUR_ITEM))
            .withColumns({"bookingdate": _local("CreatedDate"), "channel_label": order_channel(F.col("Channel")),
                          "product": group})
            .where(F.col("bookingdate") >= FIRST_DAY)
            .select(*heads, "ticketcode", "ticketprice", "checkcode").distinct())
    groups = (sold.join(build_ticket_names(tickets), "ticketcode", "left")
              .groupBy(*heads, "hotelname").agg(F.sum("ticketprice").cast("double").alias("price")))
    counted = groups.withColumn("n", F.count("*").over(Window.partitionBy("OrderCode")))
    charges = sum((F.coalesce(F.col(name).cast("double"), F.lit(0.0)) * sign for name, sign in (
        ("surcharge", 1), ("totalchangeratecode", 1), ("CouponValue", -1))), F.lit(0.0))
    product = (F.when(F.endswith("product", F.lit("EXPRESS COMBO")), "COMBO PQE")
               .when(F.contains("product", F.lit("GOLF AWAY")), "GOLF AWAY RETREAT")
               .when(F.contains("product", F.lit("XUÂN")), "XUÂN VIVU").otherwise(F.col("product")))
    return counted.select(
        "bookingdate", F.col("OrderCode").alias("ordercode"), F.col("SaleChannel").alias("salechannel"),
        F.col("channel_label").alias("channel"), F.col("MembershipCode").alias("membershipcode"),
        F.coalesce(F.col("price") + charges / F.col("n"), F.col("TotalAmount").cast("double")).alias("totalamount"),
        F.col("CouponValue").alias("couponvalue"), product.alias("groupname"), "hotelname",
        F.lit("TOUR").alias("system"), _no_text().alias("nationality")).distinct()


def build_bundle_revenue(lines: DataFrame) -> DataFrame:
    """Paid flight-and-hotel bundles per order, hotel and campaign, each with the full order amount."""
    sold = (lines.where((F.col("PaymentStatus") == labels.PAID_STATUS) & F.col("rateplanname").isNotNull())
            .withColumn("bookingdate", _local("CreatedDate")).where(F.col("bookingdate") >= FIRST_DAY))
    return sold.select(
        "bookingdate", F.col("OrderCode").alias("ordercode"), F.col("SaleChannel").alias("salechannel"),
        order_channel(F.col("Channel")).alias("channel"), F.col("MembershipCode").alias("membershipcode"),
        F.col("TotalAmount").cast("double").alias("totalamount"), F.col("CouponValue").alias("couponvalue"),
        _first_found(F.lower("rateplanname"), BUNDLE_CAMPAIGNS).alias("groupname"), "hotelname",
        F.lit("BUNDLE").alias("system"), _no_text().alias("nationality")).distinct()


def build_flight_routes(lines: DataFrame) -> DataFrame:
    """Round-trip route and destination of each paid flight order."""
    sold = lines.where((F.col("PaymentStatus") == labels.PAID_STATUS) & (F.col("OrderItemType") == FLIGHT_ITEM)
                       & (utc_date(F.col("CreatedDate")) >= FIRST_DAY))
    start, end = (_first_found(F.lower(name), AIRPORTS) for name in ("startpoint", "endpoint"))
    grouped = (sold.groupBy(utc_date(F.col("CreatedDate")).alias("bookingdate"), F.col("OrderCode").alias("ordercode"),
                            order_channel(F.col("Channel")).alias("channel"), F.col("SaleChannel").alias("salechannel"),
                            F.col("MembershipCode").alias("membershipcode"), F.col("TotalAmount").alias("totalamount"))
               .agg(F.array_sort(F.collect_list(start)).alias("starts"),
                    F.array_sort(F.collect_list(F.when(end.isNotNull(), F.struct(
                        F.col("leg_no").isNull().alias("unplaced"), "leg_no", end.alias("code"))))).alias("ends")))
    homes = F.filter("starts", lambda code: code.isin(*HOME_AIRPORTS))
    away = F.filter("starts", lambda code: ~code.isin(*HOME_AIRPORTS))
    is_route = (F.size("starts") == 2) & (F.size(homes) == 1)
    place = F.create_map(*[F.lit(text) for pair in AIRPORT_DESTINATIONS.items() for text in pair])
    return grouped.select(
        "bookingdate", "ordercode", "channel", "salechannel", "membershipcode", "totalamount",
        F.when(is_route, F.concat(F.get(homes, F.lit(0)), F.lit("-"), F.get(away, F.lit(0)))).alias("route"),
        F.when(F.size("ends") > 0, F.array_join("ends.code", "-")).alias("return_route"),
        F.when(is_route, F.try_element_at(place, F.get(away, F.lit(0)))).alias("destination"))


def build_hotel_order_report(orders: DataFrame, items: DataFrame, reservations: DataFrame,
                             sheets: DataFrame) -> DataFrame:
    """Every guest of every current hotel order, with buyer, stay, rate plan, hotel name, price and markup."""
    profiles, rates = json_array(F.col("Profiles"), GUEST_PROFILE), json_array(F.col("Roomrates"), NIGHTLY_RATE)
    guests = F.array_distinct(F.transform(F.filter(profiles, lambda p: p["profileType"] == "Guest"), lambda p: F.struct(
        full_name(p["lastName"], p["firstName"]).alias("FullnameCustomer"), p["phoneNumber"].alias("PhoneNumberCustomer"),
        p["email"].alias("EmailCustomer"), p["nationality"].alias("Nationality"))))
    plans = F.array_distinct(F.transform(rates, lambda r: F.struct(
        r["roomTypeRefID"].alias("RoomTypeId"), r["ratePlanRefID"].alias("RatePlanId"),
        r["ratePlanName"].alias("RatePlanName"), r["ratePlanCode"].alias("RatePlanCode"),
        r["roomType"]["name"].alias("RoomType"))))
    versions = sheets.where(F.col("hotel_id").isNotNull())
    newest = Window.partitionBy("hotel_id", "hotel_source").orderBy(
        F.desc_nulls_last("updated_time"), F.desc_nulls_last("processed_date"))
    names = (versions.withColumn("_age", F.rank().over(newest)).where(F.col("_age") == 1)
             .select(F.col("hotel_id").alias("HotelId"), F.col("hotel_name").alias("HotelName")).distinct())
    markups = (build_markup_totals(reservations).where(F.col("CrsReservationId").isNotNull())
               .withColumnRenamed("markup", "MarkUpPriceRoom"))
    occupancy = {name: json_text_field(F.col("RoomOccupancy"), field).try_cast("int").alias(name)
                 for name, field in (("AdultQuantity", "numberOfAdult"), ("ChildQuantity", "numberOfChild"))}
    stays = (reservations.select(
        F.col("id").alias("stay_id"), "HotelId", "CrsReservationId", F.col("ArrivalDate").alias("CheckInDate"),
        F.col("DepartureDate").alias("CheckOutDate"), F.col("Total").alias("SalePrice"),
        F.col("CreatedTime").alias("CreatedAt"), F.col("CrsRoomConfirmationNumber").alias("BookingId"),
        F.size(rates).cast("int").alias("LengthOfStay"), *occupancy.values(), guests.alias("guests"), plans.alias("plans"))
        .where((F.size("guests") > 0) & (F.size("plans") > 0))
        .join(markups, "CrsReservationId", "left").join(names, "HotelId", "left"))
    links = items.where(F.col("ProductVariantId").isNotNull() & F.col("OrderId").isNotNull()).select(
        "OrderId", F.lower("ProductVariantId").alias("stay_id"))
    buyers = orders.select(
        "Id", "OrderCode", "TransactionId", "PaymentType", "PaymentStatus", F.col("Status").alias("OrderStatus"),
        "SaleChannel", "Channel", "CreatedDate", full_name(F.col("lastName"), F.col("firstName")).alias("Fullname"),
        "PhoneNumber", "Email", F.when(F.col("MembershipCode") == "", "GUEST").otherwise(F.col("MembershipCode"))
        .alias("MembershipCode"), "PromotionName", "CouponValue", F.col("TotalPayment").alias("TotalAmount"),
        F.lit(0.0).alias("Surcharge"), F.lit("").alias("SurchargeDetail"), "Note",
        F.col("TotalPayment").alias("PriceRoom"), "AgentId", "CouponCode", "AccountantStatus")
    rows = (links.join(stays, "stay_id").join(buyers, links["OrderId"] == buyers["Id"])
            .select("*", F.inline("guests")).select("*", F.inline("plans")))
    return rows.select(
        "Id", "OrderId", "OrderCode", "TransactionId", "PaymentType", "PaymentStatus", "OrderStatus", "SaleChannel",
        "Channel", "CreatedDate", "Fullname", "PhoneNumber", "Email", "FullnameCustomer", "PhoneNumberCustomer",
        "EmailCustomer", "MembershipCode", "PromotionName", "CouponValue", "TotalAmount", "Surcharge", "SurchargeDetail",
        "Note", "CheckInDate", "CheckOutDate", "HotelId", "RoomTypeId", "RatePlanId", "RatePlanName", "RatePlanCode",
        "AdultQuantity", "ChildQuantity", "Nationality", "PriceRoom", "MarkUpPriceRoom", "SalePrice", "CreatedAt",
        "RoomType", "HotelName", "AgentId", "BookingId", "LengthOfStay", "CouponCode", "AccountantStatus").distinct()


def build_hotel_revenue(report: DataFrame, sheets: DataFrame) -> DataFrame:
    """Paid hotel orders, one row each, with their leading campaign; programme orders are left out whole."""
    plans = sheets.where(F.col("rate_plan_code").isNotNull()).select(
        F.col("rate_plan_code").alias("RatePlanCode"), "group_code").distinct()
    paid = report.where((F.col("PaymentStatus") == labels.PAID_STATUS) & (utc_date(F.col("CreatedDate")) >= FIRST_DAY))
    leading = Window.partitionBy("Id").orderBy(
        F.desc_nulls_last("group_code"), F.asc_nulls_last("HotelName"), F.asc_nulls_last("Nationality"))
    kept = (paid.join(plans, "RatePlanCode", "left").withColumn("_place", F.row_number().over(leading))
            .where((F.col("_place") == 1) & ~F.coalesce(F.col("group_code").isin(*PROGRAMMES), F.lit(False))))
    return kept.select(
        F.col("Id").alias("order_id"), _local("CreatedDate").alias("bookingdate"), F.col("OrderCode").alias("ordercode"),
        F.col("SaleChannel").alias("salechannel"), order_channel(F.col("Channel")).alias("channel"),
        F.col("MembershipCode").alias("membershipcode"), F.col("TotalAmount").cast("double").alias("totalamount"),
        F.col("CouponValue").alias("couponvalue"), F.col("group_code").alias("groupname"),
        F.col("HotelName").alias("hotelname"), F.lit("HOTEL").alias("system"), F.col("Nationality").alias("nationality"))


def build_programme_revenue(reservations: DataFrame, sheets: DataFrame) -> DataFrame:
    """Live reservations booked under staff and affiliate programmes, as sales lines."""
    plans = sheets.where(F.col("group_code").isin(*PROGRAMMES)).select(
        F.col("rate_plan_code").alias("rate_plan_codes"), "group_code").distinct()
    live = (reservations.where(F.col("status").isin(*labels.LIVE_STATUSES) & ~F.col("organization").contains("Northwind"))
            .withColumn("bookingdate", _local("booking_date")).where(F.col("bookingdate") >= FIRST_DAY))
    return live.join(plans, "rate_plan_codes").select(
        "bookingdate", F.col("room_confirmation_number").alias("ordercode"),
        F.col("distribution_channel").alias("salechannel"), F.lit("0").alias("channel"),
        _no_text().alias("membershipcode"), F.col("Total").cast("double").alias("totalamount"),
        F.lit(0).cast("decimal(20,4)").alias("couponvalue"), F.col("group_code").alias("groupname"),
        F.col("property_name").alias("hotelname"), F.lit("PROGRAMME").alias("system"),
        F.col("Nationality").alias("nationality")).distinct()


def reported_property(sales: DataFrame, corrections: DataFrame | None = None, aliases: DataFrame | None = None) -> DataFrame:
    """``sales`` with ``hotelname`` as reports show it, in three steps.

    ``corrections`` (ordercode, hotelname) set the property of single orders,
    also to NULL where an order covers several.  ``aliases`` (alias, hotelname)
    then translate foreign or older names.  Last, known names become their
    canonical code, unknown ones stay, and NULL becomes ``ALL_PROPERTIES``.
    Each order and alias is listed once at most.
    """
    if corrections is not None:
        fixes = corrections.select("ordercode", F.col("hotelname").alias("_fixed"), F.lit(True).alias("_listed"))
        sales = sales.join(fixes, "ordercode", "left").withColumn(
            "hotelname", F.when(F.col("_listed"), F.col("_fixed")).otherwise(F.col("hotelname"))).drop("_fixed", "_listed")
    if aliases is not None:
        sales = replaced(sales, "hotelname", aliases, "alias", "hotelname")
    name = F.col("hotelname")
    return sales.withColumn("hotelname", F.coalesce(canonical_property(name), name, F.lit(ALL_PROPERTIES)))


def build_revenue_tracking(sales: DataFrame, links: DataFrame, orders: DataFrame, sheets: DataFrame,
                           corrections: DataFrame | None = None, aliases: DataFrame | None = None) -> DataFrame:
    """All sales lines with guest nationality, market and reported property, without repeated rows.

    A missing nationality is taken from the guests linked to the order; an
    order with guests of several nations has a row for each.
    """
    parts = F.split("system_id", " ## ")
    guests = links.where(F.col("system_id").contains("GUEST") & F.col("valid_nationality").isNotNull()).select(
        F.get(parts, F.lit(1)).alias("Id"), "valid_nationality")
    linked = (orders.select("Id", F.col("OrderCode").alias("ordercode")).join(guests, "Id")
              .select("ordercode", "valid_nationality", F.lit(True).alias("_open")).distinct())
    nations = sheets.where(F.col("nation_code").isNotNull()).select(
        "nation_code", "nation_group_code", "nation_group", F.col("nationality").alias("nationality_detail"), "short_nation")
    filled = (sales.withColumn("_open", F.when(F.col("nationality").isNull(), True))
              .join(linked, ["ordercode", "_open"], "left")
              .withColumn("nationality", F.coalesce("nationality", "valid_nationality")))
    market = F.create_map(*[F.lit(text) for pair in MARKETS.items() for text in pair])
    known = reported_property(filled, corrections, aliases)
    return known.join(nations, known["nationality"] == nations["nation_code"], "left").select(
        *SALES_LINE,
        F.coalesce(F.try_element_at(market, F.col("short_nation")), F.lit(OTHER_MARKETS)).alias("short_nation"),
        "nation_group_code", "nation_group", "nation_code", "nationality_detail").distinct()


def build_target_attainment(targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Every e-commerce target with the revenue sold for its month, module and property.

    Lines that differ only in how the property is spelled, or for bundles in
    the campaign, count once.
    """
    once = (sales.withColumns({
        "_property": canonical_property(F.col("hotelname")),
        "groupname": F.when(F.col("system") != "BUNDLE", F.col("groupname"))})
        .where(F.col("_property").isNotNull()).drop("hotelname").distinct())
    sold = once.groupBy(F.trunc("bookingdate", "month").alias("_month"), F.col("system").alias("_module"), "_property").agg(
        F.sum("totalamount").alias("_sold"))
    asked = targets.where(F.col("month").isNotNull())
    match = ((F.trunc(asked["month"], "month") == sold["_month"]) & (asked["module"] == sold["_module"])
             & (canonical_property(asked["hotel"]) == sold["_property"]))
    revenue = F.coalesce("_sold", F.lit(0.0))
    return asked.join(sold, match, "left").select(
        "month", "region", "destination", F.col("hotel").alias("resort"), "module", "kpi", revenue.alias("revenue"),
        F.when(F.col("kpi") != 0, revenue / F.col("kpi").cast("double")).alias("attainment"))


def ticket_property_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property names behind available tour tickets."""
    return build_ticket_names(read_table(spark, source_dir, "tickets"))


def tour_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of paid tours."""
    return build_tour_revenue(read_table(spark, source_dir, "sales_lines"), read_table(spark, source_dir, "tickets"))


def bundle_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of paid bundles."""
    return build_bundle_revenue(read_table(spark, source_dir, "sales_lines"))


def flight_routes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Routes of paid flight orders, stored whole."""
    return overwrite_table(build_flight_routes(read_table(spark, source_dir, "sales_lines")),
                           target or job_dir(spark, "flight_routes"))


def _hotel_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_hotel_order_report(
        build_current_orders(read_table(spark, source_dir, "raw_orders")),
        build_current_items(read_table(spark, source_dir, "raw_order_items")),
        build_current_reservations(read_table(spark, source_dir, "raw_reservations")),
        read_table(spark, source_dir, "mapping_sheets"))


def hotel_order_report(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The full hotel order report, stored whole with the time of the run."""
    report = _hotel_orders(spark, source_dir)
    stored = overwrite_table(report.withColumn("run_time", F.current_timestamp()),
                             target or job_dir(spark, "hotel_order_report"))
    return stored.select(*report.columns)


def hotel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of paid hotel orders."""
    return build_hotel_revenue(_hotel_orders(spark, source_dir), read_table(spark, source_dir, "mapping_sheets"))


def programme_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of staff and affiliate programmes."""
    return build_programme_revenue(read_table(spark, source_dir, "crs_reservations"),
                                   read_table(spark, source_dir, "mapping_sheets"))


def _all_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines of all businesses; hotel orders alone have an ``order_id``, which tells equal ones apart."""
    parts = [job(spark, source_dir) for job in (tour_revenue, bundle_revenue, hotel_revenue, programme_revenue)]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def revenue_tracking(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Sales of all lines of business with nationality, market and property, stored whole."""
    tracked = build_revenue_tracking(
        _all_sales(spark, source_dir), read_table(spark, source_dir, "booking_links"),
        read_table(spark, source_dir, "raw_orders"), read_table(spark, source_dir, "mapping_sheets"))
    return overwrite_table(tracked, target or job_dir(spark, "revenue_tracking"))


def ecommerce_kpi_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly e-commerce targets with the revenue sold against them."""
    return build_target_attainment(read_table(spark, source_dir, "mapping_sheets"), _all_sales(spark, source_dir))


def property_kpi(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly property targets under the canonical code, stored whole."""
    code = canonical_property(F.col("target_property"))
    targets = read_table(spark, source_dir, "mapping_sheets").where(code.isNotNull()).select(
        F.col("target_month").alias("month"), code.alias("PropertyCode"), "room_nights", "revenue",
        region(F.col("target_property")).alias("Custom"))
    return overwrite_table(targets, target or job_dir(spark, "property_kpi"))


def rate_plan_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rate plans of known properties with programme group and room package, stored whole."""
    code = canonical_property(F.col("property_name"))
    plans = read_table(spark, source_dir, "mapping_sheets").where(code.isNotNull()).select(
        "rate_plan_code", "group_code", code.alias("PropertyName"), "room_package")
    return overwrite_table(plans, target or job_dir(spark, "rate_plan_dimension"))
