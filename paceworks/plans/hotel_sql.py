"""Reference SQL (DuckDB dialect) stating what the hotel JSON jobs return."""

from __future__ import annotations

from paceworks.plans.shop_sql import CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL, CURRENT_RESERVATIONS_SQL

_PROFILE = ('[{"firstName":"VARCHAR","lastName":"VARCHAR","profileType":"VARCHAR",'
            '"isPrimary":"BOOLEAN","nationality":"VARCHAR"}]')
_RATE = ('[{"stayDate":"VARCHAR","ratePlanCode":"VARCHAR",'
         '"roomType":{"id":"VARCHAR","name":"VARCHAR"}}]')
_PRICE = '[{"stayDate":"VARCHAR","markupExchangeToCash":"VARCHAR"}]'


def _array(c: str, shape: str) -> str:
    """Parsed JSON array, or NULL for NULL, malformed or non-array text."""
    return (f"CASE WHEN json_valid({c}) AND json_type({c}) = 'ARRAY' "
            f"THEN from_json({c}, '{shape}') END")


CRS_MARKUP_TOTALS_SQL = f"""
SELECT CrsReservationId, sum(TRY_CAST(e.markupExchangeToCash AS DOUBLE)) AS markup
FROM (SELECT CrsReservationId, unnest({_array("CustomPriceInfo", _PRICE)}) AS e
      FROM ({CURRENT_RESERVATIONS_SQL}))
GROUP BY CrsReservationId
"""

RESERVATION_GUEST_PROFILES_SQL = f"""
SELECT id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS position,
       unnest(a, recursive := true)
FROM (SELECT id, {_array("Profiles", _PROFILE)} AS a FROM ({CURRENT_RESERVATIONS_SQL}))
"""

_NIGHTS = f"""
SELECT id, HotelId, CAST(len(a) AS INTEGER) AS length_of_stay,
       CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS position, unnest(a) AS r
FROM (SELECT id, HotelId, {_array("Roomrates", _RATE)} AS a FROM ({CURRENT_RESERVATIONS_SQL}))
"""

RESERVATION_NIGHTLY_RATES_SQL = f"""
SELECT id, position, TRY_CAST(r.stayDate AS DATE) AS stay_date, r.ratePlanCode AS rate_plan_code,
       r.roomType.id AS room_type_id, r.roomType.name AS room_type_name, length_of_stay
FROM ({_NIGHTS})
"""

NIGHTS_BY_RATE_PLAN_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', TRY_CAST(r.stayDate AS DATE)) AS DATE) AS stay_month, HotelId,
       r.ratePlanCode AS rate_plan_code, count(*) AS nights, count(DISTINCT id) AS reservations
FROM ({_NIGHTS}) GROUP BY ALL
"""

HOTEL_ORDER_GUESTS_SQL = f"""
WITH r AS (
  SELECT id, {_array("Profiles", _PROFILE)} AS guests, {_array("Roomrates", _RATE)} AS rates,
         TRY_CAST(json_extract_string(RoomOccupancy, '$.numberOfAdult') AS INTEGER) AS adults,
         TRY_CAST(json_extract_string(RoomOccupancy, '$.numberOfChild') AS INTEGER) AS children
  FROM ({CURRENT_RESERVATIONS_SQL})),
g AS (SELECT id, unnest(guests) AS g FROM r),
n AS (SELECT id, unnest(rates) AS n FROM r)
SELECT DISTINCT o.OrderCode, r.id AS reservation_id, g.g.lastName || ' ' || g.g.firstName AS guest_name,
       g.g.nationality AS nationality, n.n.ratePlanCode AS rate_plan_code,
       n.n.roomType.id AS room_type_id, CAST(len(r.rates) AS INTEGER) AS length_of_stay,
       r.adults, r.children, o.TotalPayment AS total_amount
FROM ({CURRENT_ORDERS_SQL}) o
JOIN ({CURRENT_ITEMS_SQL}) i ON i.OrderId = o.Id
JOIN r ON lower(i.ProductVariantId) = r.id
JOIN g ON g.id = r.id AND g.g.profileType = 'Guest'
JOIN n ON n.id = r.id
"""
