"""Reference SQL (DuckDB dialect) stating what the order reports return."""

from __future__ import annotations

from paceworks.plans.shop_sql import CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL

_CHANNEL = """CASE {c} WHEN 1 THEN 'Online Website' WHEN 2 THEN 'Online App'
  WHEN 3 THEN 'Online Chatbot' WHEN 4 THEN 'Offline Website'
  WHEN 10 THEN 'Booking Theme Park' WHEN 11 THEN 'Theme Park App' END"""
_SALE_CHANNEL = """CASE {c} WHEN 'online' THEN 'Online' WHEN 'corporation' THEN 'Công ty'
  WHEN 'customerservice' THEN 'Chăm sóc khách hàng' WHEN 'property' THEN 'Cơ sở'
  WHEN 'internal' THEN 'Nội bộ' WHEN 'travelagent' THEN 'Đại lý' WHEN 'b2b' THEN 'B2B' END"""
_PEARLS = "CASE WHEN lower({c}) LIKE '%pearl%' THEN {c} ELSE 'NON PEARL' END"

ORDER_CHANNEL_LABEL_SQL = f"""
SELECT Channel, {_CHANNEL.format(c="Channel")} AS channels
FROM (SELECT DISTINCT Channel FROM raw_orders)
"""

SALE_CHANNEL_LABEL_SQL = f"""
SELECT SaleChannel, {_SALE_CHANNEL.format(c="SaleChannel")} AS sale_channels
FROM (SELECT DISTINCT SaleChannel FROM raw_orders)
"""

MEMBERSHIP_TIER_SQL = f"""
SELECT MembershipCode, {_PEARLS.format(c="MembershipCode")} AS pearls
FROM (SELECT DISTINCT MembershipCode FROM raw_orders)
"""

_PAID = f"SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE PaymentStatus = 2 AND TotalPayment <> 0"

BASKET_TYPE_SQL = f"""
WITH p AS ({_PAID}),
s AS (
  SELECT p.OrderCode, string_agg(CAST(i.OrderItemType AS VARCHAR), ',') AS s
  FROM p LEFT JOIN ({CURRENT_ITEMS_SQL}) i ON i.OrderId = p.Id
  GROUP BY p.OrderCode)
SELECT OrderCode,
  CASE WHEN contains(s, '4') AND contains(s, '3') THEN 'BUNDLE'
       WHEN contains(s, '5') THEN 'THEME_PARK' WHEN contains(s, '4') THEN 'HOTEL'
       WHEN contains(s, '3') THEN 'FLIGHT' WHEN contains(s, '2') THEN 'TOUR'
       WHEN contains(s, '1') THEN 'VOUCHER' WHEN contains(s, '7') THEN 'THEME_PARK_TOUR' END
  AS order_item_group
FROM s
"""

ORDER_PAYMENTS_REPORT_SQL = f"""
WITH p AS ({_PAID}),
sums AS (
  SELECT CAST(CreatedDate AT TIME ZONE 'UTC' AS DATE) AS sale_date, OrderCode AS order_code,
         CouponCode, {_CHANNEL.format(c="Channel")} AS channels, SaleChannel,
         {_PEARLS.format(c="MembershipCode")} AS pearls,
         CAST(sum(CouponValue) AS DECIMAL(38,4)) AS coupon_value,
         CAST(sum(TotalPayment) AS DECIMAL(38,4)) AS total_payment,
         CAST(sum(SubTotal) AS DECIMAL(38,4)) AS sub_total
  FROM p GROUP BY ALL),
b AS ({BASKET_TYPE_SQL})
SELECT DISTINCT sale_date, order_code,
  CASE WHEN trim(CouponCode, ' ') = '' THEN NULL ELSE CouponCode END AS coupon_code,
  coupon_value, total_payment, sub_total, pearls, channels,
  {_SALE_CHANNEL.format(c="SaleChannel")} AS sale_channels, b.order_item_group
FROM sums LEFT JOIN b ON b.OrderCode = sums.order_code
"""

ORDER_ITEM_COUNTS_SQL = f"""
SELECT Id, OrderId,
  CASE WHEN OrderId IS NOT NULL THEN count(*) OVER (PARTITION BY OrderId) END AS items_in_order
FROM ({CURRENT_ITEMS_SQL})
"""

ORDER_BUYER_PROFILE_SQL = f"""
SELECT Id, lastName || ' ' || firstName AS full_name,
  CASE WHEN MembershipCode = '' THEN 'GUEST' ELSE MembershipCode END AS membership,
  CASE WHEN trim(CouponCode, ' ') = '' THEN NULL ELSE CouponCode END AS coupon_code
FROM ({CURRENT_ORDERS_SQL})
"""

DAILY_PAID_ORDER_TOTALS_SQL = f"""
SELECT CAST(CreatedDate AT TIME ZONE 'UTC' AS DATE) AS sale_date,
  {_CHANNEL.format(c="Channel")} AS channels, count(DISTINCT OrderCode) AS orders,
  CAST(sum(TotalPayment) AS DECIMAL(38,4)) AS total_payment,
  CAST(sum(SubTotal) AS DECIMAL(38,4)) AS sub_total,
  CAST(sum(CouponValue) AS DECIMAL(38,4)) AS coupon_value
FROM ({_PAID}) GROUP BY ALL
"""
