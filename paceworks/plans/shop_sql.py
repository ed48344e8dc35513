"""Reference SQL (DuckDB dialect) stating what the current-version jobs return.

Each constant is a query over the source tables registered as views under
their own names; tests compare the Spark jobs with them.  Ties on the
version order are broken by every other column, greatest first, as the
Spark jobs do.
"""

from __future__ import annotations

from paceworks.sources.schemas import SCHEMAS


def _newest_first(table: str, key: str, order: list[str]) -> str:
    if table == "raw_orders":
        order = [*order, "PaymentStatus", "TotalPayment"]
    others = [f.name for f in SCHEMAS[table].fields if f.name not in (key, *order)]
    return ", ".join(f"{c} DESC NULLS LAST" for c in [*order, *others])


def current_rows_sql(table: str, key: str, order: list[str]) -> str:
    """Newest version per non-null key."""
    return (f"SELECT * FROM {table} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY "
            f"{_newest_first(table, key, order)}) = 1")


CURRENT_ORDERS_SQL = current_rows_sql("raw_orders", "Id", ["modifiedDate", "processed_date"])
CURRENT_ITEMS_SQL = current_rows_sql("raw_order_items", "Id", ["modifiedDate", "processed_date"])
CURRENT_RESERVATIONS_SQL = f"""
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
       || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id, r.*
FROM (SELECT lower(hex(Id)) AS h, * EXCLUDE (Id)
      FROM ({current_rows_sql("raw_reservations", "Id", ["updatedTime", "processed_date"])})) r
"""

LATEST_RESERVATION_VERSION_SQL = f"""
SELECT id, updatedTime, processed_date, HotelId, CrsReservationId, ArrivalDate, DepartureDate,
       Total, Profiles, Roomrates, RoomOccupancy, CustomPriceInfo
FROM ({CURRENT_RESERVATIONS_SQL})
"""

LATEST_ORDER_VERSION_SQL = f"""
SELECT Id, modifiedDate, processed_date, CreatedDate, OrderCode, PaymentStatus, Channel,
       SaleChannel, MembershipCode, CouponCode, CouponValue, SubTotal, TotalPayment
FROM ({CURRENT_ORDERS_SQL})
"""

LATEST_ORDER_ITEM_VERSION_SQL = f"""
SELECT Id, modifiedDate, processed_date, OrderId, ProductVariantId, OrderItemType,
       DiscountValue, CreatedDate
FROM ({CURRENT_ITEMS_SQL})
"""

CURRENT_RAW_TABLES_SQL = """
SELECT 'raw_reservations' AS table_name, count(*) AS version_rows, count(DISTINCT Id) AS current_rows
FROM raw_reservations
UNION ALL
SELECT 'raw_orders', count(*), count(DISTINCT Id) FROM raw_orders
UNION ALL
SELECT 'raw_order_items', count(*), count(DISTINCT Id) FROM raw_order_items
"""

# Local day in the group's zone, a fixed UTC+7 offset.
_LOCAL_DAY = "CAST((({c}) AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE)"

ORDER_LAST_CHANGE_DAY_SQL = f"""
WITH t AS (
  SELECT *, {_LOCAL_DAY.format(c="modifiedDate")} AS mod_day,
         {_LOCAL_DAY.format(c="CreatedDate")} AS new_day FROM raw_orders),
g AS (
  SELECT *, max(mod_day) OVER (PARTITION BY OrderCode) AS last_mod,
         max(new_day) OVER (PARTITION BY OrderCode) AS last_new FROM t)
SELECT OrderCode, Id, modifiedDate, CreatedDate, processed_date FROM g
WHERE CASE WHEN last_mod IS NOT NULL THEN mod_day = last_mod ELSE new_day = last_new END
"""

ORDER_ITEMS_LAST_CREATED_DAY_SQL = f"""
WITH t AS (SELECT *, {_LOCAL_DAY.format(c="CreatedDate")} AS day FROM raw_order_items)
SELECT OrderId, Id, ProductVariantId, OrderItemType, CreatedDate
FROM (SELECT *, max(day) OVER (PARTITION BY OrderId) AS last_day FROM t)
WHERE day = last_day
"""
