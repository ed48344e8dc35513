"""Reference SQL (DuckDB dialect) stating the payment history of orders."""

from __future__ import annotations

ORDER_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT ON (Id, valid_from) Id, coalesce(modifiedDate, CreatedDate) AS valid_from, PaymentStatus, Status, TotalPayment
  FROM raw_orders ORDER BY Id, valid_from, processed_date DESC NULLS LAST, PaymentStatus DESC NULLS LAST,
    Status DESC NULLS LAST, TotalPayment DESC NULLS LAST),
told AS (
  SELECT *, row_number() OVER w = 1 OR PaymentStatus IS DISTINCT FROM lag(PaymentStatus) OVER w
    OR Status IS DISTINCT FROM lag(Status) OVER w OR TotalPayment IS DISTINCT FROM lag(TotalPayment) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY Id ORDER BY valid_from))
SELECT Id, valid_from, lead(valid_from) OVER (PARTITION BY Id ORDER BY valid_from) AS valid_to, PaymentStatus, Status, TotalPayment
FROM told WHERE changed
"""
