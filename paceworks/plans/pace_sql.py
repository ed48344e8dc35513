"""Reference SQL (DuckDB dialect) stating what the pace jobs return.

The positions are written the plain way -- a business date by stay date
grid joined to the credited ledger once per lens -- so that comparing them
with the Spark jobs also checks the lens expansion those jobs use.
Dates come from the default report parameters.
"""

from __future__ import annotations

from paceworks.plans.params import PaceParams

_P = PaceParams()
_AS_OF = f"DATE '{_P.as_of.isoformat()}'"
_FIRST_B = f"DATE '{_P.business_dates[0].isoformat()}'"
_STAY_START = f"DATE '{_P.stay_start.isoformat()}'"
_STAY_END = f"DATE '{_P.stay_end.isoformat()}'"

_PROFILE = """CASE WHEN {t}.agent_id IS NOT NULL AND {t}.company_id IS NOT NULL AND c.commission = 'N'
  THEN {t}.company_id ELSE coalesce({t}.agent_id, {t}.company_id) END"""
_SERVERS = "(SELECT DISTINCT property_code, opera_server FROM property_map)"
_OTHERS = "'11. Khách khác - Others'"

BOOKED_LEDGER_DAILY_SQL = f"""
SELECT b.business_date, b.resort, b.considered_date AS stay_date, p.opera_server AS server,
       {_PROFILE.format(t="b")} AS profile_id, coalesce(m.market_group, {_OTHERS}) AS market_group,
       sum(b.stay_rooms) AS rns, CAST(sum(b.total_revenue) AS DECIMAL(38,4)) AS total_rev
FROM booked_snapshots b
LEFT JOIN market_segments m ON b.market_code = m.market_code
LEFT JOIN rate_commissions c ON b.rate_code = c.rate_code
LEFT JOIN {_SERVERS} p ON b.resort = p.property_code
GROUP BY ALL
"""

ACTUALS_LEDGER_DAILY_SQL = f"""
SELECT 1 AS part, s.reservation_date + 1 AS business_date, s.resort, s.reservation_date AS stay_date,
       p.opera_server AS server, {_PROFILE.format(t="s")} AS profile_id,
       coalesce(s.market_group, {_OTHERS}) AS market_group,
       CAST(NULL AS VARCHAR) AS rev_class, CAST(NULL AS VARCHAR) AS rev_class_desc,
       CAST(NULL AS VARCHAR) AS sub_rev_class,
       sum(s.stay_rooms) AS rns, CAST(0 AS DECIMAL(38,4)) AS total_rev
FROM stay_stats s
LEFT JOIN rate_commissions c ON s.rate_code = c.rate_code
LEFT JOIN {_SERVERS} p ON s.resort = p.property_code
WHERE s.room_class_group IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 2, business_date, resort, stay_date, server, profile_id, market_group, rev_class,
       rev_class_desc, sub_rev_class, CAST(0 AS BIGINT),
       CASE WHEN rev_class IS NOT NULL AND rev_class_desc IS NOT NULL
             AND rev_class_desc NOT IN ('00.Non revenue', '', '99.Other', '08.Golf')
             AND sub_rev_class IS NOT NULL
             AND sub_rev_class NOT IN ('RC0205', 'RC0206', 'RC0207', 'RC0208', 'RC0902',
                                       'RC0502', 'RC0702', 'RC1002', 'RC0302', 'RC0402')
            THEN total END
FROM (
  SELECT l.trx_date + 1 AS business_date, l.resort, l.trx_date AS stay_date,
         p.opera_server AS server, {_PROFILE.format(t="l")} AS profile_id,
         coalesce(m.market_group, {_OTHERS}) AS market_group, l.rev_class, l.rev_class_desc,
         l.sub_rev_class, CAST(sum(l.net_amount) AS DECIMAL(38,4)) AS total
  FROM ledger_postings l
  LEFT JOIN market_segments m ON l.market_code = m.market_code
  LEFT JOIN rate_commissions c ON l.rate_code = c.rate_code
  LEFT JOIN {_SERVERS} p ON l.resort = p.property_code
  WHERE l.trx_date < {_AS_OF}
  GROUP BY ALL)
"""

_CREDIT_CTES = f"""
booked AS ({BOOKED_LEDGER_DAILY_SQL}),
actual AS ({ACTUALS_LEDGER_DAILY_SQL}),
kept AS (
  SELECT 'booked' AS ledger, business_date, resort, stay_date, server, profile_id, market_group,
         rns, total_rev FROM booked
  UNION ALL
  SELECT 'actual', business_date, resort, stay_date, server, profile_id, market_group, rns, total_rev
  FROM actual),
owners AS (
  SELECT k.ledger, k.business_date, k.resort, k.stay_date,
         coalesce(p.master_account, 'NO PROFILE') AS account,
         coalesce(s.sg1_mg, p.sg1, 'NO SIC') AS sg1, coalesce(s.sic1_mg, p.sic1, 'NO-SIC') AS sic1,
         coalesce(s.r1_mg, p.r1, CAST(1 AS DECIMAL(7,6))) AS r1,
         coalesce(s.sg2_mg, p.sg2) AS sg2, coalesce(s.sic2_mg, p.sic2) AS sic2,
         coalesce(s.r2_mg, p.r2) AS r2,
         CAST(k.rns AS DECIMAL(20,0)) AS rns, CAST(k.total_rev AS DECIMAL(30,4)) AS rev
  FROM kept k
  LEFT JOIN profile_owners p ON k.server = p.server AND k.profile_id = p.profile_id
  LEFT JOIN profile_owners s ON k.server = s.server AND k.profile_id = s.profile_id
                            AND k.market_group = s.segment
  WHERE NOT coalesce(k.rns = 0 AND k.total_rev = 0, false)),
credit AS (
  SELECT ledger, business_date, resort, stay_date, account, sale_group, sic,
         sum(rns) AS rns, sum(rev) AS total_rev
  FROM (SELECT ledger, business_date, resort, stay_date, account, sg1 AS sale_group, sic1 AS sic,
               rns * r1 AS rns, rev * r1 AS rev FROM owners
        UNION ALL
        SELECT ledger, business_date, resort, stay_date, account, sg2, sic2, rns * r2, rev * r2
        FROM owners WHERE sg2 IS NOT NULL)
  GROUP BY ALL)"""

LEDGER_OWNER_CREDIT_SQL = f"""
WITH {_CREDIT_CTES}
SELECT ledger, business_date, resort, stay_date, account, sale_group, sic,
       CAST(rns AS DOUBLE) AS rns, CAST(total_rev AS DOUBLE) AS total_rev
FROM credit
"""

_GRID = f"""
SELECT CAST(b AS DATE) AS business_date, CAST(d AS DATE) AS stay_date
FROM generate_series({_FIRST_B}, {_AS_OF}, INTERVAL 1 DAY) t(b),
     generate_series({_STAY_START}, {_STAY_END}, INTERVAL 1 DAY) s(d)"""



def _lens(name: str, cutoff: str, stay: str) -> str:
    """Rows read through one lens: actuals known by the cutoff plus the
    cutoff's snapshot, for the (possibly shifted) stay date."""
    return f"""
  SELECT '{name}' AS lens, g.business_date, year(g.stay_date) AS year, month(g.stay_date) AS month,
         c.resort, c.account, c.sale_group, c.sic, c.rns, c.total_rev
  FROM grid g JOIN credit c ON c.stay_date = {stay}
   AND ((c.ledger = 'actual' AND c.business_date <= {cutoff})
     OR (c.ledger = 'booked' AND c.business_date = {cutoff}))"""


_CUR = _lens("cur", "g.business_date", "g.stay_date")
_LY = _lens("ly", "CAST(g.business_date - INTERVAL 1 YEAR AS DATE)",
            "CAST(g.stay_date - INTERVAL 12 MONTH AS DATE)")
_DAY = _lens("d", "g.business_date - 1", "g.stay_date")
_WEEK = _lens("w", "g.business_date - 7", "g.stay_date")
_MONTH = _lens("m", "CAST(date_trunc('month', g.business_date) AS DATE)", "g.stay_date")

_KEYS = "business_date, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, resort, account, sale_group, sic"

PACE_POSITION_SQL = f"""
WITH {_CREDIT_CTES}, grid AS ({_GRID}), r AS ({_CUR})
SELECT {_KEYS}, CAST(sum(rns) AS DOUBLE) AS rns, CAST(sum(total_rev) AS DOUBLE) AS total_rev
FROM r WHERE resort IS NOT NULL GROUP BY ALL
"""

PACE_LAST_YEAR_SQL = f"""
WITH {_CREDIT_CTES}, grid AS ({_GRID}), r AS ({_LY})
SELECT {_KEYS}, CAST(sum(rns) AS DOUBLE) AS rns_ly, CAST(sum(total_rev) AS DOUBLE) AS total_rev_ly
FROM r WHERE resort IS NOT NULL GROUP BY ALL
"""


def _pickup(measure: str, lens: str) -> str:
    return (f"CAST(coalesce(sum(CASE WHEN lens = 'cur' THEN {measure} END), 0)"
            f" - coalesce(sum(CASE WHEN lens = '{lens}' THEN {measure} END), 0) AS DOUBLE)")


PACE_PICKUP_SQL = f"""
WITH {_CREDIT_CTES}, grid AS ({_GRID}),
r AS ({_CUR} UNION ALL {_DAY} UNION ALL {_WEEK} UNION ALL {_MONTH})
SELECT {_KEYS},
  {_pickup("rns", "d")} AS pu_rns_d, {_pickup("total_rev", "d")} AS pu_trev_d,
  {_pickup("rns", "w")} AS pu_rns_w, {_pickup("total_rev", "w")} AS pu_trev_w,
  {_pickup("rns", "m")} AS pu_rns_m, {_pickup("total_rev", "m")} AS pu_trev_m
FROM r WHERE resort IS NOT NULL GROUP BY ALL
"""

_BLOCK = """
SELECT resort_{n} AS resort, stay_y_{n} AS stay_y, stay_m_{n} AS stay_m, sell_y_{n} AS sell_y,
       sell_m_{n} AS sell_m, account_{n} AS account, sales_group_{n} AS sales_group, sic_{n} AS sic,
       CAST(sum(rns_{n}) AS DECIMAL(38,4)) AS rns, CAST(sum(trev_mil_{n}) AS DECIMAL(38,4)) AS trev
FROM budget_sheet GROUP BY ALL"""

BUDGET_UNPIVOT_SQL = f"{_BLOCK.format(n=1)}\nUNION ALL\n{_BLOCK.format(n=2)}"

BUDGET_ALIGNMENT_SQL = f"""
WITH budget AS ({BUDGET_UNPIVOT_SQL}),
months AS (SELECT DISTINCT business_date, year(stay_date) AS year, month(stay_date) AS month
           FROM ({_GRID}))
SELECT m.business_date, CAST(m.year AS BIGINT) AS year, CAST(m.month AS BIGINT) AS month,
       b.resort, b.account, b.sales_group AS sale_group, b.sic,
       CAST(coalesce(sum(b.rns), 0) AS DECIMAL(38,4)) AS bg_dt_rns,
       CAST(coalesce(sum(b.trev), 0) AS DECIMAL(38,4)) AS bg_dt_trev,
       CAST(coalesce(sum(CASE WHEN b.sell_y = year(m.business_date)
                               AND b.sell_m = month(m.business_date) THEN b.rns END), 0)
            AS DECIMAL(38,4)) AS bg_ds_rns,
       CAST(coalesce(sum(CASE WHEN b.sell_y = year(m.business_date)
                               AND b.sell_m = month(m.business_date) THEN b.trev END), 0)
            AS DECIMAL(38,4)) AS bg_ds_trev
FROM months m JOIN budget b ON b.stay_y = m.year AND b.stay_m = m.month
WHERE b.resort IS NOT NULL
GROUP BY ALL
"""

BUDGET_RUN_RATE_SQL = f"""
WITH a AS ({BUDGET_ALIGNMENT_SQL}),
d AS (SELECT *, CAST(day(last_day(business_date)) AS DOUBLE) AS month_days,
             CAST(last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1))
                  - business_date AS DOUBLE) AS days_left FROM a)
SELECT business_date, year, month, resort, account, sale_group, sic,
       CAST(bg_ds_rns AS DOUBLE) / month_days AS ds_rns_d,
       CAST(bg_ds_trev AS DOUBLE) / month_days AS ds_trev_d,
       CAST(bg_dt_rns AS DOUBLE) / nullif(days_left, 0) AS require_rns,
       CAST(bg_dt_trev AS DOUBLE) / nullif(days_left, 0) AS require_trev
FROM d
"""

DEPARTMENT_RESORTS_SQL = """
SELECT DISTINCT property_code FROM property_map
WHERE pkd IN ('SALES NORTH', 'SALES SOUTH') AND property_code IS NOT NULL
"""

SALES_GROUP_DIMENSION_SQL = "SELECT DISTINCT * FROM profile_owners"

PACE_DEPARTMENT_REVENUE_SQL = f"""
WITH {_CREDIT_CTES}, grid AS ({_GRID}), r AS ({_CUR}),
pos AS (SELECT business_date, year, month, resort, account, sale_group, sic,
               sum(rns) AS rns, sum(total_rev) AS total_rev
        FROM r WHERE resort IS NOT NULL GROUP BY ALL),
bud AS ({BUDGET_ALIGNMENT_SQL}),
u AS (SELECT business_date, year, month, resort, account, sale_group, sic, rns, total_rev,
             CAST(NULL AS DECIMAL(38,4)) AS budget FROM pos
      UNION ALL
      SELECT business_date, year, month, resort, account, sale_group, sic, NULL, NULL, bg_dt_trev FROM bud),
chosen AS (SELECT * FROM u WHERE year >= {_P.report_year_floor}
           AND resort IN ({DEPARTMENT_RESORTS_SQL}))
SELECT business_date, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
       CASE WHEN resort = 'LBV' THEN 'LBR' ELSE resort END AS resort, account, sale_group, sic,
       coalesce(CAST(sum(rns) AS DOUBLE), 0) AS rns,
       coalesce(CAST(sum(total_rev) AS DOUBLE), 0) / {_P.money_unit} AS total_rev,
       coalesce(CAST(sum(budget) AS DOUBLE), 0) AS budget
FROM chosen GROUP BY ALL
"""

PACE_DAILY_APPEND_SQL = PACE_DEPARTMENT_REVENUE_SQL

SNAPSHOT_PARTITION_LOAD_SQL = """
SELECT business_date, count(*) AS rows, CAST(sum(total_revenue) AS DECIMAL(38,4)) AS total_revenue
FROM booked_snapshots GROUP BY business_date
"""

POSTING_QUARANTINE_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN trx_date IS NULL THEN 'missing trx_date'
              WHEN resort IS NULL OR trim(resort, ' ') = '' THEN 'missing resort'
              WHEN net_amount IS NULL THEN 'missing net_amount'
              ELSE 'valid' END AS reason
  FROM ledger_postings) GROUP BY reason
"""


def _lens_sum(measure: str, lens: str) -> str:
    return f"coalesce(sum(CASE WHEN lens = '{lens}' THEN {measure} END), 0)"


_FACTS = ["rns", "trev", "rns_stly", "trev_stly", "pu_rns_d", "pu_trev_d", "pu_rns_w", "pu_trev_w",
          "pu_rns_m", "pu_trev_m"]
_IN_MILLIONS = {"trev", "trev_stly", "pu_trev_d", "pu_trev_w", "pu_trev_m"}
_BUDGETS = ["bg_dt_rns", "bg_dt_trev", "bg_ds_rns", "bg_ds_trev"]


def _published(measure: str) -> str:
    value = f"coalesce(CAST({measure} AS DOUBLE), 0)"
    return f"{value} / {_P.money_unit} AS {measure}" if measure in _IN_MILLIONS else f"{value} AS {measure}"


def _per_day(budget: str, days: str) -> str:
    return f"CASE WHEN {days} <> 0 THEN coalesce(CAST({budget} AS DOUBLE), 0) / {days} END"


SALES_PACE_WIDE_SQL = f"""
WITH {_CREDIT_CTES}, grid AS ({_GRID}),
r AS ({_CUR} UNION ALL {_LY} UNION ALL {_DAY} UNION ALL {_WEEK} UNION ALL {_MONTH}),
pos AS (
  SELECT business_date, year, month, resort, account, sale_group, sic,
    {_lens_sum("rns", "cur")} AS rns, {_lens_sum("total_rev", "cur")} AS trev,
    {_lens_sum("rns", "ly")} AS rns_stly, {_lens_sum("total_rev", "ly")} AS trev_stly,
    {_lens_sum("rns", "cur")} - {_lens_sum("rns", "d")} AS pu_rns_d,
    {_lens_sum("total_rev", "cur")} - {_lens_sum("total_rev", "d")} AS pu_trev_d,
    {_lens_sum("rns", "cur")} - {_lens_sum("rns", "w")} AS pu_rns_w,
    {_lens_sum("total_rev", "cur")} - {_lens_sum("total_rev", "w")} AS pu_trev_w,
    {_lens_sum("rns", "cur")} - {_lens_sum("rns", "m")} AS pu_rns_m,
    {_lens_sum("total_rev", "cur")} - {_lens_sum("total_rev", "m")} AS pu_trev_m
  FROM r WHERE resort IS NOT NULL GROUP BY ALL),
bud AS ({BUDGET_ALIGNMENT_SQL}),
u AS (
  SELECT business_date, year, month, resort, account, sale_group, sic, {", ".join(_FACTS)},
         {", ".join(f"NULL AS {b}" for b in _BUDGETS)} FROM pos
  UNION ALL
  SELECT business_date, year, month, resort, account, sale_group, sic,
         {", ".join(f"NULL AS {m}" for m in _FACTS)}, {", ".join(_BUDGETS)} FROM bud),
s AS (
  SELECT business_date, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month,
         CASE WHEN resort = 'LBV' THEN 'LBR' ELSE resort END AS resort, account, sale_group, sic,
         {", ".join(f"sum({m}) AS {m}" for m in _FACTS + _BUDGETS)}
  FROM u
  WHERE year >= {_P.report_year_floor} AND resort IN ({DEPARTMENT_RESORTS_SQL})
  GROUP BY ALL),
d AS (
  SELECT *, CAST(day(last_day(business_date)) AS DOUBLE) AS month_days,
         CAST(last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1))
              - business_date AS DOUBLE) AS days_left
  FROM s)
SELECT business_date, year, month,
  CASE WHEN year * 12 + month < year(business_date) * 12 + month(business_date) THEN 'Last months'
       WHEN (year = year(business_date) AND month BETWEEN month(business_date) AND month(business_date) + 3)
         OR (year = year(business_date) + 1 AND month(business_date) - month > 8)
       THEN 'Current & next 3 months'
       ELSE 'Next months' END AS type,
  CAST(year AS VARCHAR) || ' - ' || lpad(CAST(month AS VARCHAR), 2, '0') AS month_type,
  resort, account, sale_group, sic,
  {", ".join(_published(m) for m in _FACTS + _BUDGETS)},
  {_per_day("bg_ds_rns", "month_days")} AS ds_rns_d, {_per_day("bg_ds_trev", "month_days")} AS ds_trev_d,
  {_per_day("bg_dt_rns", "days_left")} AS require_rns, {_per_day("bg_dt_trev", "days_left")} AS require_trev
FROM d
"""

SALES_PACE_REPORT_SQL = f"""
WITH w AS ({SALES_PACE_WIDE_SQL}),
names AS (SELECT DISTINCT property_code, region, brand, full_name, short_name, new_region, pkd
          FROM property_map WHERE property_code <> 'LBV')
SELECT w.business_date, w.month_type, w.account AS channels, w.trev AS total_rev,
       w.bg_dt_trev AS budget, w.resort, n.full_name AS property_name, w.sale_group, w.sic,
       w.year, w.month,
       CASE WHEN contains(n.full_name, 'Hải Lam') THEN 'Hải Lam'
            WHEN contains(n.full_name, 'Sơn Thủy') THEN 'Sơn Thủy'
            WHEN contains(n.full_name, 'Đồi Cát') THEN 'Đồi Cát'
            WHEN contains(n.full_name, 'Bến Mây') THEN 'Bến Mây' END AS destination
FROM w LEFT JOIN names n ON w.resort = n.property_code
"""
