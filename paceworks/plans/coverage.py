"""What the hand-kept mapping sheets lack, and what it costs the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.sources.tables import read_table

#: Fact table, its amount column (None: it has none), and the sheet column that should list each code column.
MAPPED_CODES = (
    ("booked_snapshots", "total_revenue", {
        "market_code": "market_segments.market_code", "rate_code": "rate_commissions.rate_code",
        "resort": "property_map.property_code", "agent_id": "profile_owners.profile_id",
        "company_id": "profile_owners.profile_id"}),
    ("ledger_postings", "net_amount", {
        "market_code": "market_segments.market_code", "rate_code": "rate_commissions.rate_code",
        "resort": "property_map.property_code", "agent_id": "profile_owners.profile_id",
        "company_id": "profile_owners.profile_id"}),
    ("stay_stats", None, {
        "rate_code": "rate_commissions.rate_code", "resort": "property_map.property_code",
        "agent_id": "profile_owners.profile_id", "company_id": "profile_owners.profile_id"}),
    ("crs_reservations", "Total", {
        "rate_plan_codes": "mapping_sheets.rate_plan_code", "Nationality": "mapping_sheets.nation_code"}),
    ("sales_lines", "ticketprice", {"ticketcode": "tickets.Code"}),
)


def build_code_totals(facts: DataFrame, table: str, amount: str | None, columns: list[str]) -> DataFrame:
    """Rows and money per code, for all code columns in one pass over the table; NULL codes say nothing."""
    codes = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("code")) for c in columns]))
    money = F.col(amount) if amount else F.lit(None)
    return (facts.select(codes.alias("_code"), money.cast("decimal(20,4)").alias("_amount")).where("_code.code IS NOT NULL")
            .groupBy(F.lit(table).alias("table_name"), "_code.column_name", "_code.code")
            .agg(F.count("*").alias("rows"), F.sum("_amount").cast("decimal(38,4)").alias("amount")))


def mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes in the facts that no mapping sheet lists, with the rows and money they affect.

    Codes are compared as exact text, so a padded code is a gap.  Facts are
    summed per code before they meet the sheets.
    """
    totals = reduce(DataFrame.unionByName, [
        build_code_totals(read_table(spark, source_dir, table), table, amount, list(columns))
        for table, amount, columns in MAPPED_CODES])
    places = {(table, column, sheet) for table, _, columns in MAPPED_CODES for column, sheet in columns.items()}
    listed = []
    for sheet in sorted({sheet for *_, sheet in places}):
        name, key = sheet.split(".")
        uses = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
                         for table, column, used in sorted(places) if used == sheet])
        codes = read_table(spark, source_dir, name).select(F.col(key).cast("string").alias("code")).distinct()
        listed.append(codes.select(F.inline(uses), "code"))
    local = (F.col("column_name") == "Nationality") & F.col("code").isin(*labels.NATIONALITY_RECODES)
    return totals.where(~local).join(reduce(DataFrame.unionByName, listed), ["table_name", "column_name", "code"], "left_anti")
