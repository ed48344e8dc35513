"""Current web-shop tables from raw, versioned rows.

Every change of a shop order, order item or hotel reservation adds a raw
version row, loaded possibly days later and possibly twice.  The builders
here resolve the current version of each record, and keep the last day's
versions where reports want a day rather than a single version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.dates import local_date
from paceworks.functions.keys import guid_text
from paceworks.operators.versions import keep_group_max, keep_last_change_day, latest_version
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_table
from paceworks.sources.tables import read_table

RESERVATION_COLUMNS = ["id", "updatedTime", "processed_date", "HotelId", "CrsReservationId",
                       "ArrivalDate", "DepartureDate", "Total", "Profiles", "Roomrates",
                       "RoomOccupancy", "CustomPriceInfo"]
ORDER_COLUMNS = ["Id", "modifiedDate", "processed_date", "CreatedDate", "OrderCode",
                 "PaymentStatus", "Channel", "SaleChannel", "MembershipCode", "CouponCode",
                 "CouponValue", "SubTotal", "TotalPayment"]
ITEM_COLUMNS = ["Id", "modifiedDate", "processed_date", "OrderId", "ProductVariantId",
                "OrderItemType", "DiscountValue", "CreatedDate"]


def build_current_reservations(raw: DataFrame) -> DataFrame:
    """Newest version per binary reservation id, the id rendered as GUID text.

    Versions are ordered by update time, then load time, so a late load of an
    older version never wins.  All source columns are kept, ``Id`` replaced
    by the text ``id``.  Versions equal in id, update time and load time are
    full copies of each other, so they need no further tie-breaker: the
    ranking reads three columns and a report that needs few columns
    shuffles only those.
    """
    current = latest_version(raw, ["Id"], ["updatedTime", "processed_date"], tie_breakers=[])
    others = [c for c in current.columns if c != "Id"]
    return current.select(guid_text(F.col("Id")).alias("id"), *others)


def build_current_orders(raw: DataFrame) -> DataFrame:
    """Newest version per order id: modification time, then load time.

    Versions tied on both may differ in any column, so all columns decide
    between them.  Otherwise two reports, or two reads within one, could take
    different versions.
    """
    return latest_version(raw, ["Id"], ["modifiedDate", "processed_date"])


def build_current_items(raw: DataFrame) -> DataFrame:
    """Newest version per order item id: modification time, then load time.

    Versions equal in id, modification time and load time are full copies,
    so no further tie-breaker is needed and unread columns are pruned.
    """
    return latest_version(raw, ["Id"], ["modifiedDate", "processed_date"], tie_breakers=[])


def build_order_last_change_day(raw_orders: DataFrame) -> DataFrame:
    """Each order code's versions from its last local modification day, or
    its last local creation day when no version was ever modified."""
    kept = keep_last_change_day(raw_orders, ["OrderCode"],
                                local_date(F.col("modifiedDate"), labels.LOCAL_ZONE),
                                local_date(F.col("CreatedDate"), labels.LOCAL_ZONE))
    return kept.select("OrderCode", "Id", "modifiedDate", "CreatedDate", "processed_date")


def build_items_last_created_day(raw_items: DataFrame) -> DataFrame:
    """Each order's item rows created on its last local creation day."""
    kept = keep_group_max(raw_items, ["OrderId"], local_date(F.col("CreatedDate"), labels.LOCAL_ZONE))
    return kept.select("OrderId", "Id", "ProductVariantId", "OrderItemType", "CreatedDate")


def latest_reservation_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current hotel reservations, one per id."""
    return build_current_reservations(read_table(spark, source_dir, "raw_reservations")) \
        .select(*RESERVATION_COLUMNS)


def latest_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current shop orders, one per id."""
    return build_current_orders(read_table(spark, source_dir, "raw_orders")).select(*ORDER_COLUMNS)


def latest_order_item_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order items, one per id."""
    return build_current_items(read_table(spark, source_dir, "raw_order_items")).select(*ITEM_COLUMNS)


def order_last_change_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order versions of each order code's last change day."""
    return build_order_last_change_day(read_table(spark, source_dir, "raw_orders"))


def order_items_last_created_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order item rows of each order's last creation day."""
    return build_items_last_created_day(read_table(spark, source_dir, "raw_order_items"))


CURRENT_TABLES = {
    "raw_reservations": ("reservations", build_current_reservations, "id"),
    "raw_orders": ("orders", build_current_orders, "Id"),
    "raw_order_items": ("order_items", build_current_items, "Id"),
}


def write_current_tables(spark: SparkSession, source_dir: str, target: str) -> dict[str, DataFrame]:
    """Rebuild and store the current reservation, order and item tables.

    Each table is replaced whole; the stored tables are returned, so later
    reports read them instead of recomputing the versions.
    """
    stored = {}
    for source, (table, build, _) in CURRENT_TABLES.items():
        stored[source] = overwrite_table(build(read_table(spark, source_dir, source)),
                                         f"{target}/{table}")
    return stored


def current_raw_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the current tables and report version rows read and rows kept."""
    target = target or job_dir(spark, "current_raw_tables")
    stored = write_current_tables(spark, source_dir, target)
    reports = []
    for source, (_, _, key) in CURRENT_TABLES.items():
        versions = (read_table(spark, source_dir, source)
                    .agg(F.count(F.lit(1)).alias("n")).select(F.lit("version").alias("kind"), "n"))
        kept = (stored[source].agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("current").alias("kind"), "n"))
        reports.append(versions.unionByName(kept)
                       .groupBy(F.lit(source).alias("table_name"))
                       .agg(F.sum(F.when(F.col("kind") == "version", F.col("n"))).alias("version_rows"),
                            F.sum(F.when(F.col("kind") == "current", F.col("n"))).alias("current_rows")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
