"""Links between reservations and the web-shop orders that they were sold with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.plans.shop import build_current_orders
from paceworks.sources.tables import read_table

HOTEL_ITEM = 4


def build_reservation_links(links: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """The shop order code behind each reservation's free-text reference.

    A reference names the order itself, or a confirmation number that leads
    to the order through its reservation and item.
    """
    text = F.col("reservation_reference_id")
    confirmed = F.startswith(text, F.lit(" / "))
    after_comma = F.regexp_extract(text, r"(?s)^[^,]*,\s*([^/]*)/", 1)
    direct = F.when(text.contains(","), after_comma).otherwise(F.substring_index(text, "/", 1))
    named = links.where(text.isNotNull() & ~confirmed).select("id", direct.alias("order_code"))
    number = F.regexp_extract(text, r"(?s)^[^/]*/\s*(.*)$", 1)
    numbered = links.where(text.isNotNull() & confirmed).select("id", number.alias("number")).where(
        F.startswith("number", F.lit("ODR-"))).distinct()
    booked = links.where(F.col("opera_confirmation_number").isNotNull()).select(
        F.col("opera_confirmation_number").alias("number"), F.lower("reservation_id").alias("stay")).distinct()
    sold = items.select(F.lower("ProductVariantId").alias("stay"), "OrderId").distinct()
    codes = orders.select(F.col("Id").alias("OrderId"), F.col("OrderCode").alias("order_code")).distinct()
    traced = (numbered.join(booked, "number").join(sold, "stay", "left").join(codes, "OrderId", "left")
              .select("id", "order_code"))
    return named.where(F.startswith("order_code", F.lit("ODR-"))).unionByName(traced).distinct()


def build_order_reconciliation(orders: DataFrame, items: DataFrame, links: DataFrame, reservations: DataFrame) -> DataFrame:
    """What each hotel order was paid, what its reservations cost, and whether the two match.

    ``orders`` are current orders, ``links`` (id, order_code) those of
    ``build_reservation_links``.  Both sides are summed per order code before
    they meet, so neither repeats the other's amounts.
    """
    code = F.rtrim("OrderCode")
    paid = orders.where(F.col("PaymentStatus") == labels.PAID_STATUS).select("Id", code.alias("order_code"), "TotalPayment")
    hotel_orders = items.where(F.col("OrderItemType") == HOTEL_ITEM).select(F.col("OrderId").alias("Id")).distinct()
    sold = paid.join(hotel_orders.withColumn("_hotel", F.lit(1)), "Id", "left").groupBy("order_code").agg(
        F.sum("TotalPayment").alias("paid"), F.max("_hotel").alias("_hotel"))
    named = links.where(F.col("order_code").isNotNull()).select("id", F.rtrim("order_code").alias("order_code")).distinct()
    is_live = F.col("status").isin(*labels.LIVE_STATUSES)
    booked = (reservations.select("id", "status", "Total").dropDuplicates(["id"]).join(named, "id").groupBy("order_code").agg(
        F.sum(F.when(is_live, F.col("Total"))).alias("booked"), F.count_if(is_live).alias("live_reservations"),
        F.count_if(~is_live).alias("other_reservations")))
    both = sold.join(booked, "order_code", "full").where((F.col("_hotel") == 1) | F.col("live_reservations").isNotNull())
    amounts = both.select("order_code", *[F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("paid", "booked")],
                          *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("live_reservations", "other_reservations")])
    outcome = (F.when(F.col("live_reservations") + F.col("other_reservations") == 0, "no reservation")
               .when((F.col("live_reservations") == 0) & (F.col("paid") > 0), "paid, not live")
               .when(F.col("live_reservations") == 0, "not live").when(F.col("paid") <= 0, "not paid")
               .when(F.col("booked") > F.col("paid"), "underpaid").otherwise("settled"))
    return amounts.withColumn("outcome", outcome)


def read_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id`` and ``order_code`` of the reservations in a folder of tables."""
    return build_reservation_links(*(read_table(spark, source_dir, name)
                                     for name in ("booking_links", "raw_order_items", "raw_orders")))


def reservation_order_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop order codes of reservations, from their free-text references."""
    return read_links(spark, source_dir)


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid hotel orders against the reservations held for them."""
    return build_order_reconciliation(
        build_current_orders(read_table(spark, source_dir, "raw_orders")), read_table(spark, source_dir, "raw_order_items"),
        read_links(spark, source_dir), read_table(spark, source_dir, "crs_reservations"))
