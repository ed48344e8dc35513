"""Reference SQL (DuckDB dialect) stating what the jobs on reservation and order links return."""

from __future__ import annotations

RESERVATION_ORDER_LINK_SQL = r"""
WITH named AS (
  SELECT id, CASE WHEN contains(t, ',') THEN regexp_extract(t, '^[^,]*,\s*([^/]*)/', 1, 's')
                  ELSE split_part(t, '/', 1) END AS order_code
  FROM (SELECT id, reservation_reference_id AS t FROM booking_links) WHERE NOT starts_with(t, ' / ')),
numbered AS (
  SELECT id, regexp_extract(reservation_reference_id, '^[^/]*/\s*(.*)$', 1, 's') AS number
  FROM booking_links WHERE starts_with(reservation_reference_id, ' / '))
SELECT id, order_code FROM named WHERE starts_with(order_code, 'ODR-')
UNION
SELECT n.id, o.OrderCode FROM numbered n
JOIN booking_links b ON b.opera_confirmation_number = n.number
LEFT JOIN raw_order_items i ON lower(i.ProductVariantId) = lower(b.reservation_id)
LEFT JOIN raw_orders o ON o.Id = i.OrderId
WHERE starts_with(n.number, 'ODR-')
"""

ORDER_RECONCILIATION_SQL = f"""
WITH current_orders AS (
  SELECT DISTINCT ON (Id) * FROM raw_orders WHERE Id IS NOT NULL
  ORDER BY Id, modifiedDate DESC NULLS LAST, processed_date DESC NULLS LAST, PaymentStatus DESC NULLS LAST,
           TotalPayment DESC NULLS LAST),
sold AS (
  SELECT rtrim(OrderCode, ' ') AS order_code, sum(TotalPayment) AS paid,
         bool_or(Id IN (SELECT OrderId FROM raw_order_items WHERE OrderItemType = 4)) AS hotel
  FROM current_orders WHERE PaymentStatus = 2 GROUP BY 1),
held AS (
  SELECT order_code, sum(Total) FILTER (live) AS booked, count(*) FILTER (live) AS lives, count(*) FILTER (NOT live) AS others
  FROM (SELECT DISTINCT id, rtrim(order_code, ' ') AS order_code FROM ({RESERVATION_ORDER_LINK_SQL}) WHERE order_code IS NOT NULL)
  JOIN (SELECT DISTINCT id, Total, status IN ('Confirmed', 'Reserved', 'Checked In', 'Checked Out') AS live
        FROM crs_reservations) USING (id)
  GROUP BY 1),
both_sides AS (
  SELECT order_code, coalesce(paid, 0) AS paid, coalesce(booked, 0) AS booked, coalesce(lives, 0) AS live_reservations,
         coalesce(others, 0) AS other_reservations
  FROM sold FULL JOIN held USING (order_code) WHERE hotel OR lives IS NOT NULL)
SELECT order_code, CAST(paid AS DECIMAL(38, 4)) AS paid, CAST(booked AS DECIMAL(38, 4)) AS booked,
  live_reservations, other_reservations,
  CASE WHEN live_reservations + other_reservations = 0 THEN 'no reservation'
       WHEN live_reservations = 0 AND paid > 0 THEN 'paid, not live'
       WHEN live_reservations = 0 THEN 'not live'
       WHEN paid <= 0 THEN 'not paid'
       WHEN booked > paid THEN 'underpaid' ELSE 'settled' END AS outcome
FROM both_sides
"""
