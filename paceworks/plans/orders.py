"""Web-shop order reports: labels, baskets, buyers and payments.

All reports read the current order and item versions (see
``paceworks.plans.shop``).  A paid order has payment status 2 and a
non-zero total payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.dates import utc_date
from paceworks.functions.rules import classify
from paceworks.functions.text import blank_to_null, empty_to, full_name
from paceworks.operators.versions import count_per_group
from paceworks.plans.shop import build_current_items, build_current_orders
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_table
from paceworks.sources.tables import read_table

MONEY_SUM = "decimal(38,4)"


def order_channel(c: Column) -> Column:
    return classify(c, labels.ORDER_CHANNEL_LABELS)


def sale_channel(c: Column) -> Column:
    return classify(c, labels.SALE_CHANNEL_LABELS)


def membership(c: Column) -> Column:
    """The code itself for loyalty members (token in any case), else the
    non-member bucket, also for NULL and empty codes."""
    return F.when(F.lower(c).contains(labels.MEMBERSHIP_TOKEN), c) \
            .otherwise(F.lit(labels.NON_MEMBER))


def paid(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("PaymentStatus") == labels.PAID_STATUS)
                         & (F.col("TotalPayment") != 0))


def build_basket_types(paid_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Basket type per order code from the item types its orders contain.

    The basket rules test digits of the comma-joined item types, so an
    order code's basket depends only on which digits occur in its types.
    Each digit is aggregated as a flag per order code -- an aggregation
    Spark combines map-side -- instead of collecting the joined text.
    """
    digit_flags = [F.max(F.coalesce(F.col("_types").contains(d), F.lit(False))).alias(f"_has_{d}")
                   for d in labels.BASKET_DIGITS]
    typed = items.select("OrderId", F.col("OrderItemType").cast("string").alias("_types"))
    flags = (paid_orders.select("Id", "OrderCode")
             .join(typed, paid_orders["Id"] == typed["OrderId"], "left")
             .groupBy("OrderCode").agg(*digit_flags))
    # Rebuild a digit string from the flags and apply the basket rules to it.
    present = F.concat(*[F.when(F.col(f"_has_{d}"), F.lit(d)).otherwise(F.lit(""))
                         for d in labels.BASKET_DIGITS])
    return flags.select("OrderCode", classify(present, labels.BASKET_RULES).alias("order_item_group"))


def build_order_payments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Paid orders with summed amounts, channel, member tier and basket."""
    paid_orders = paid(orders)
    baskets = build_basket_types(paid_orders, items).withColumnRenamed("OrderCode", "order_code")
    sums = (paid_orders
            .groupBy(utc_date(F.col("CreatedDate")).alias("sale_date"),
                     F.col("OrderCode").alias("order_code"), "CouponCode",
                     order_channel(F.col("Channel")).alias("channels"), "SaleChannel",
                     membership(F.col("MembershipCode")).alias("pearls"))
            .agg(F.sum("CouponValue").cast(MONEY_SUM).alias("coupon_value"),
                 F.sum("TotalPayment").cast(MONEY_SUM).alias("total_payment"),
                 F.sum("SubTotal").cast(MONEY_SUM).alias("sub_total")))
    return (sums.join(baskets, on="order_code", how="left")
            .select("sale_date", "order_code", blank_to_null(F.col("CouponCode")).alias("coupon_code"),
                    "coupon_value", "total_payment", "sub_total", "pearls", "channels",
                    sale_channel(F.col("SaleChannel")).alias("sale_channels"), "order_item_group")
            .distinct())


def build_daily_paid_totals(orders: DataFrame) -> DataFrame:
    """Paid order count and takings per day and order channel."""
    return (paid(orders)
            .groupBy(utc_date(F.col("CreatedDate")).alias("sale_date"),
                     order_channel(F.col("Channel")).alias("channels"))
            .agg(F.count_distinct("OrderCode").alias("orders"),
                 F.sum("TotalPayment").cast(MONEY_SUM).alias("total_payment"),
                 F.sum("SubTotal").cast(MONEY_SUM).alias("sub_total"),
                 F.sum("CouponValue").cast(MONEY_SUM).alias("coupon_value")))


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_current_orders(read_table(spark, source_dir, "raw_orders"))


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_current_items(read_table(spark, source_dir, "raw_order_items"))


def order_channel_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of each order channel code seen."""
    raw = read_table(spark, source_dir, "raw_orders").select("Channel").distinct()
    return raw.select("Channel", order_channel(F.col("Channel")).alias("channels"))


def sale_channel_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of each sale-channel key seen."""
    raw = read_table(spark, source_dir, "raw_orders").select("SaleChannel").distinct()
    return raw.select("SaleChannel", sale_channel(F.col("SaleChannel")).alias("sale_channels"))


def membership_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty tier of each membership code seen."""
    raw = read_table(spark, source_dir, "raw_orders").select("MembershipCode").distinct()
    return raw.select("MembershipCode", membership(F.col("MembershipCode")).alias("pearls"))


def basket_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket type of each paid order code."""
    return build_basket_types(paid(_orders(spark, source_dir)), _items(spark, source_dir))


def order_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current item with the number of current items in its order."""
    items = _items(spark, source_dir).select("Id", "OrderId")
    return count_per_group(items, "OrderId", "items_in_order").select("Id", "OrderId", "items_in_order")


def order_buyer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned buyer name, membership and coupon of each current order."""
    return _orders(spark, source_dir).select(
        "Id", full_name(F.col("lastName"), F.col("firstName")).alias("full_name"),
        empty_to(F.col("MembershipCode"), "GUEST").alias("membership"),
        blank_to_null(F.col("CouponCode")).alias("coupon_code"))


def daily_paid_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily paid orders and takings per order channel."""
    return build_daily_paid_totals(_orders(spark, source_dir))


def order_payments_report(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Paid orders with amounts, channel, tier and basket, stored whole."""
    report = build_order_payments(_orders(spark, source_dir), _items(spark, source_dir))
    return overwrite_table(report, target or job_dir(spark, "order_payments_report"))
