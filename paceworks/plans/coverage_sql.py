"""Reference SQL (DuckDB dialect) stating which codes the mapping sheets lack."""

from __future__ import annotations


def _gap(table: str, column: str, sheet: str, key: str, amount: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS code, count(*) AS rows,
  CAST(sum({amount}) AS DECIMAL(38, 4)) AS amount
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {sheet} WHERE {key} IS NOT NULL) GROUP BY {column}"""


MAPPING_GAPS_SQL = "\nUNION ALL\n".join([
    *[_gap(table, column, sheet, key, amount)
      for table, amount in (("booked_snapshots", "total_revenue"), ("ledger_postings", "net_amount"), ("stay_stats", "NULL::DECIMAL(20, 4)"))
      for column, sheet, key in (("market_code", "market_segments", "market_code"), ("rate_code", "rate_commissions", "rate_code"),
                                 ("resort", "property_map", "property_code"), ("agent_id", "profile_owners", "profile_id"),
                                 ("company_id", "profile_owners", "profile_id"))
      if (table, column) != ("stay_stats", "market_code")],
    _gap("crs_reservations", "rate_plan_codes", "mapping_sheets", "rate_plan_code", "Total"),
    "SELECT * FROM (" + _gap("crs_reservations", "Nationality", "mapping_sheets", "nation_code", "Total") + ") WHERE code NOT IN ('vi', 'VI')",
    _gap("sales_lines", "ticketcode", "tickets", "Code", "ticketprice")])
