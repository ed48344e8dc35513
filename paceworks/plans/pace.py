"""The sales pace report and its ledgers.

As of each of the last eight business days, how much is on the books or
already earned per stay month, resort, account and salesperson, against
last year, against a day, a week and the month start ago, and against
budget.

Flow: booked snapshots and actual stays and postings become daily ledgers
per credited profile (``build_booked_ledger``, ``build_actuals_ledger``);
those are credited to accounts and up to two sales owners
(``build_owner_credit``); the lens expansion in
``paceworks.operators.lenses`` then turns the credited ledger into
positions per business day and stay month without a grid join; budgets
are unpivoted and repeated per business day (``build_budget_alignment``).

Money is kept in exact decimals through every sum and converted to double
only in the published columns, so results do not depend on summation order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.dates import month_index, month_label
from paceworks.functions.rules import classify
from paceworks.operators.lenses import (CURRENT, DAY_AGO, LAST_YEAR, MONTH_START, WEEK_AGO,
                                        Lens, lens_positions)
from paceworks.operators.quality import split_quarantine
from paceworks.operators.reshape import unpivot_blocks
from paceworks.plans.params import PaceParams
from paceworks.session import job_dir
from paceworks.sources.sinks import overwrite_partitions, overwrite_table, read_stored
from paceworks.sources.tables import read_table, read_tables

MONEY_SUM = "decimal(38,4)"
# Exact type of ratio-weighted measures: a 30-digit amount times a 7,6 ratio.
CREDITED = "decimal(38,10)"
REPORT_KEYS = ["resort", "account", "sale_group", "sic"]
LEDGER_KEYS = ["business_date", "resort", "stay_date", "server", "profile_id", "market_group"]


# --------------------------------------------------------------------------
# Daily ledgers per credited profile


def _with_lookups(df: DataFrame, *, market_segments: DataFrame | None,
                  rate_commissions: DataFrame) -> DataFrame:
    """Left-join the mapping sheets on exact text.

    Each matching sheet row yields its own copy, as the sheets may list a
    code twice.  The sheets have a fixed size, so Spark broadcasts them
    after checking their size against its broadcast threshold.
    """
    if market_segments is not None:
        segments = market_segments.select(F.col("market_code").alias("_seg_code"),
                                          F.col("market_group").alias("_seg_group"))
        df = df.join(segments, df["market_code"] == segments["_seg_code"], "left")
    commissions = rate_commissions.select(F.col("rate_code").alias("_com_code"),
                                          F.col("commission").alias("_commission"))
    return df.join(commissions, df["rate_code"] == commissions["_com_code"], "left")


def _with_servers(df: DataFrame, property_map: DataFrame) -> DataFrame:
    """One copy of each row for every server that the property sheet lists for its resort."""
    servers = property_map.select(F.col("property_code").alias("_prop_code"),
                                  F.col("opera_server").alias("server")).distinct()
    return df.join(servers, df["resort"] == servers["_prop_code"], "left")


def credited_profile(agent: Column, company: Column, commission: Column) -> Column:
    """The company when both ids exist and the rate pays no commission, else
    the agent, else the company."""
    return F.when(agent.isNotNull() & company.isNotNull() & (commission == "N"), company) \
            .otherwise(F.coalesce(agent, company))


CLASS_COLUMNS = ["rev_class", "rev_class_desc", "sub_rev_class"]
# Column that names the rows lying together in one partition, where a plan keeps it.
SHARD = "shard"


def _shard_of(df: DataFrame) -> list[str]:
    return [SHARD] if SHARD in df.columns else []


def eligible_revenue_class(rev_class: Column, desc: Column, sub_class: Column) -> Column:
    """Whether a posting's revenue class counts as room-night revenue."""
    return (rev_class.isNotNull() & desc.isNotNull()
            & ~desc.isin(list(labels.EXCLUDED_REVENUE_DESCRIPTIONS))
            & sub_class.isNotNull()
            & ~sub_class.isin(list(labels.EXCLUDED_SUB_REVENUE_CLASSES)))


def day_shard() -> Column:
    """One resort's stay day as known on one business date: what its size lets it hold, however long the history."""
    return F.hash("business_date", "resort", "stay_date")


def month_shard() -> Column:
    """A sixteenth, by credited profile, of one resort's stay month.

    It holds every row of the ledger groups it covers, and most rows that later
    meet in one stay month's sum.  Taking a part of the profiles only keeps it
    small where a resort or month is busy.
    """
    return F.hash(F.col("resort"), F.trunc("stay_date", "month"), F.pmod(F.hash("profile_id"), F.lit(16)))


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def build_ledgers(market_segments: DataFrame, rate_commissions: DataFrame, property_map: DataFrame,
                  *, snapshots: DataFrame | None = None, stay_stats: DataFrame | None = None,
                  postings: DataFrame | None = None, as_of: dt.date | None = None,
                  shard: Column | None = None) -> DataFrame:
    """Daily ledgers per credited profile, booked and actual, in one pass.

    * booked (``part`` NULL): room nights and revenue on the books per
      snapshot day, resort, stay day, server, credited profile and market
      group;
    * actual part 1: stayed room nights (rows with a room class), revenue 0;
    * actual part 2: posted revenue before ``as_of`` per revenue class,
      room nights 0.  The revenue of an excluded or unclassified class is
      NULL, not 0, so the group still shows.

    Actual rows are known the day after the stay.  The sources are
    appended first, so the mapping sheets are joined, and the rows
    aggregated, once for all three.

    ``shard``, an expression over the ledger's keys, brings its rows together
    for the daily sums and stays as a column.  Later sums that keep this
    column need no shuffle.  Daily keys rarely repeat within a scan task, so
    summing there first, as Spark does without it, saves little.
    """
    def shape(df: DataFrame, ledger: str, part: int | None, business_date: Column, stay_date: Column,
              market_code: Column, own_group: Column, classes: list[Column], rooms: Column,
              amount: Column) -> DataFrame:
        return df.select(F.lit(ledger).alias("ledger"), F.lit(part).cast("int").alias("part"),
                         business_date.alias("business_date"), F.col("resort"),
                         stay_date.alias("stay_date"), market_code.alias("market_code"),
                         own_group.alias("own_group"), "rate_code", "agent_id", "company_id",
                         *[c.alias(n) for c, n in zip(classes, CLASS_COLUMNS)],
                         rooms.alias("rooms"), amount.alias("amount"))

    no_classes = [_null("string")] * 3
    parts = []
    if snapshots is not None:
        parts.append(shape(snapshots, "booked", None, F.col("business_date"), F.col("considered_date"),
                           F.col("market_code"), _null("string"), no_classes, F.col("stay_rooms"),
                           F.col("total_revenue")))
    if stay_stats is not None:
        stays = stay_stats.filter(F.col("room_class_group").isNotNull())
        parts.append(shape(stays, "actual", 1, F.date_add("reservation_date", 1), F.col("reservation_date"),
                           _null("string"), F.col("market_group"), no_classes, F.col("stay_rooms"),
                           _null("decimal(20,4)")))
    if postings is not None:
        posted = postings.filter(F.col("trx_date") < F.lit(as_of))
        parts.append(shape(posted, "actual", 2, F.date_add("trx_date", 1), F.col("trx_date"),
                           F.col("market_code"), _null("string"), [F.col(c) for c in CLASS_COLUMNS],
                           _null("bigint"), F.col("net_amount")))
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)

    looked_up = _with_lookups(rows, market_segments=market_segments, rate_commissions=rate_commissions)
    group = F.coalesce(F.when(F.col("part") == 1, F.col("own_group")).otherwise(F.col("_seg_group")),
                       F.lit(labels.DEFAULT_MARKET_GROUP))
    keyed = looked_up.select(
        "ledger", "part", "business_date", "resort", "stay_date",
        credited_profile(F.col("agent_id"), F.col("company_id"), F.col("_commission")).alias("profile_id"),
        group.alias("market_group"), *CLASS_COLUMNS, "rooms", "amount")
    if shard is not None:
        keyed = keyed.repartition(shard).withColumn(SHARD, shard)
    eligible = eligible_revenue_class(*[F.col(c) for c in CLASS_COLUMNS])
    part = F.col("part")
    # A resort tells its servers, so they are added to the daily sums, not to every row.
    keys = [key for key in LEDGER_KEYS if key != "server"]
    sums = (keyed.groupBy("ledger", "part", *keys, *CLASS_COLUMNS, *_shard_of(keyed))
            .agg(F.when(part == 2, F.lit(0).cast("bigint")).otherwise(F.sum("rooms")).alias("rns"),
                 F.when(part == 1, F.lit(0).cast(MONEY_SUM))
                  .when(part == 2, F.when(eligible, F.sum("amount").cast(MONEY_SUM)))
                  .otherwise(F.sum("amount").cast(MONEY_SUM)).alias("total_rev")))
    return (_with_servers(sums, property_map)
            .select("ledger", "part", *LEDGER_KEYS, *CLASS_COLUMNS, *_shard_of(keyed), "rns", "total_rev"))


def build_booked_ledger(snapshots: DataFrame, market_segments: DataFrame,
                        rate_commissions: DataFrame, property_map: DataFrame) -> DataFrame:
    """Room nights and revenue on the books per snapshot day, resort, stay day,
    server, credited profile and market group."""
    return build_ledgers(market_segments, rate_commissions, property_map, snapshots=snapshots) \
        .select(*LEDGER_KEYS, "rns", "total_rev")


def build_actuals_ledger(stay_stats: DataFrame, postings: DataFrame, market_segments: DataFrame,
                         rate_commissions: DataFrame, property_map: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Stayed room nights (part 1) and eligible posted revenue (part 2) per
    stay day, known the day after the stay."""
    return build_ledgers(market_segments, rate_commissions, property_map, stay_stats=stay_stats,
                         postings=postings, as_of=as_of) \
        .select("part", *LEDGER_KEYS, *CLASS_COLUMNS, "rns", "total_rev")


# --------------------------------------------------------------------------
# Credit to accounts and sales owners


def build_owner_credit(ledgers: DataFrame, profile_owners: DataFrame, aggregate: bool = True) -> DataFrame:
    """Credit ledger rows to an account and up to two sales owners.

    Rows with zero nights and zero revenue are dropped (a NULL keeps them).
    The owner mapping is joined twice: by profile, and by profile and the
    row's market group as segment; per field the segment value beats the
    profile value, which beats the default.  Every matching mapping row
    yields a copy.  Owner 1 gets the measures times ratio 1 (default 1);
    owner 2, when a second sales group exists, times ratio 2.  Measures stay
    exact decimals (``CREDITED``).  ``ledgers`` has a ``ledger`` column
    (booked or actual), and where it has a shard to be summed within, that
    follows from business date, resort and stay date.  With ``aggregate`` False the credited rows are
    returned unsummed, for callers that aggregate them further anyway, and
    keep the ledger's shard.
    """
    rows = ledgers.filter(~F.coalesce((F.col("rns") == 0) & (F.col("total_rev") == 0), F.lit(False)))

    fields = ["master_account", "sg1", "sic1", "r1", "sg2", "sic2", "r2"]
    by_profile = profile_owners.select(F.col("server").alias("_p_server"),
                                       F.col("profile_id").alias("_p_profile"),
                                       *[F.col(f).alias(f"_p_{f}") for f in fields])
    segment_fields = ["sg1", "sic1", "r1", "sg2", "sic2", "r2"]
    by_segment = profile_owners.select(F.col("server").alias("_s_server"),
                                       F.col("profile_id").alias("_s_profile"),
                                       F.col("segment").alias("_s_segment"),
                                       *[F.col(f"{f}_mg").alias(f"_s_{f}") for f in segment_fields])
    joined = (rows
              .join(by_profile, (rows["server"] == by_profile["_p_server"])
                    & (rows["profile_id"] == by_profile["_p_profile"]), "left")
              .join(by_segment, (rows["server"] == by_segment["_s_server"])
                    & (rows["profile_id"] == by_segment["_s_profile"])
                    & (rows["market_group"] == by_segment["_s_segment"]), "left"))

    def pick(field: str, default=None) -> Column:
        parts = [F.col(f"_s_{field}"), F.col(f"_p_{field}")]
        if default is not None:
            parts.append(default)
        return F.coalesce(*parts)

    rns = F.col("rns").cast("decimal(20,0)")
    rev = F.col("total_rev").cast("decimal(30,4)")

    def owner(group: Column, person: Column, ratio: Column) -> Column:
        return F.struct(group.alias("sale_group"), person.alias("sic"),
                        (rns * ratio).cast(CREDITED).alias("rns"),
                        (rev * ratio).cast(CREDITED).alias("total_rev"))

    first = owner(pick("sg1", F.lit(labels.NO_SALES_GROUP)), pick("sic1", F.lit(labels.NO_SALESPERSON)),
                  pick("r1", F.lit(1).cast("decimal(7,6)")))
    second_group = pick("sg2")
    second = F.when(second_group.isNotNull(), owner(second_group, pick("sic2"), pick("r2")))
    owners = F.filter(F.array(first, second), lambda o: o.isNotNull())
    shard = _shard_of(ledgers)
    credited = (joined
                .select("ledger", "business_date", "resort", "stay_date", *shard,
                        F.coalesce(F.col("_p_master_account"), F.lit(labels.NO_ACCOUNT)).alias("account"),
                        F.explode(owners).alias("_owner"))
                .select("ledger", "business_date", "resort", "stay_date", *shard, "account",
                        "_owner.sale_group", "_owner.sic", "_owner.rns", "_owner.total_rev"))
    if not aggregate:
        return credited
    return (credited.groupBy("ledger", "business_date", "resort", "stay_date", "account", "sale_group", "sic", *shard)
            .agg(F.sum("rns").cast(CREDITED).alias("rns"),
                 F.sum("total_rev").cast(CREDITED).alias("total_rev"))
            .drop(*shard))


def credited_ledgers(sources: dict[str, DataFrame], params: PaceParams,
                     snapshot_dates: list[dt.date] | None = None, aggregate: bool = True) -> DataFrame:
    """Booked and actual ledgers credited to owners, from the raw sources.

    ``snapshot_dates`` limits the booked snapshots read to the cutoffs a
    report needs; the filter reaches the Parquet scan.
    """
    snapshots = sources["booked_snapshots"]
    if snapshot_dates is not None:
        snapshots = snapshots.filter(F.col("business_date").isin(snapshot_dates))
    ledgers = build_ledgers(sources["market_segments"], sources["rate_commissions"],
                            sources["property_map"], snapshots=snapshots,
                            stay_stats=sources["stay_stats"], postings=sources["ledger_postings"],
                            as_of=params.as_of, shard=day_shard() if aggregate else month_shard())
    return build_owner_credit(ledgers, sources["profile_owners"], aggregate)


# --------------------------------------------------------------------------
# Grid and lens positions


def build_date_grid(spark: SparkSession, params: PaceParams) -> DataFrame:
    """Business date by stay date pairs the report is computed on."""
    return (spark.range(1)
            .select(F.explode(F.array(*[F.lit(b) for b in params.business_dates]))
                    .alias("business_date"))
            .select("business_date",
                    F.explode(F.sequence(F.lit(params.stay_start), F.lit(params.stay_end)))
                    .alias("stay_date")))


def _cutoffs(params: PaceParams, lenses: list[Lens]) -> list[dt.date]:
    return sorted({lens.cutoff(b) for lens in lenses for b in params.business_dates})


def build_lens_positions(credit: DataFrame, params: PaceParams, lenses: list[Lens],
                         business_dates: list[dt.date] | None = None) -> DataFrame:
    """Credited ledger positions per business date, stay month and owner key."""
    return lens_positions(
        credit.filter(F.col("resort").isNotNull()),
        business_dates=business_dates or params.business_dates,
        stay_start=params.stay_start, stay_end=params.stay_end, lenses=lenses,
        keys=REPORT_KEYS, measures=["rns", "total_rev"], within=_shard_of(credit))


PACE_KEYS = ["business_date", "year", "month", *REPORT_KEYS]


def build_position(positions: DataFrame) -> DataFrame:
    """Current position (exact decimals) of groups that received a row."""
    return (positions.filter(F.col("cur_rows") > 0)
            .select(*PACE_KEYS, F.col("rns_cur").alias("rns"),
                    F.col("total_rev_cur").alias("total_rev")))


def _as_double(c: Column) -> Column:
    return c.cast("double")


# --------------------------------------------------------------------------
# Budgets


BUDGET_COLUMNS = ["resort", "stay_y", "stay_m", "sell_y", "sell_m", "account", "sales_group",
                  "sic", "rns", "trev_mil"]
BUDGET_KEYS = ["resort", "stay_y", "stay_m", "sell_y", "sell_m", "account", "sales_group", "sic"]


def build_budget_unpivot(budget_sheet: DataFrame) -> DataFrame:
    """The two side-by-side budget blocks as rows, summed per block and key.

    A key present in both blocks gives two rows: the blocks are appended,
    not merged.
    """
    return (unpivot_blocks(budget_sheet, BUDGET_COLUMNS, ["_1", "_2"])
            .groupBy("block", *BUDGET_KEYS)
            .agg(F.sum("rns").cast(MONEY_SUM).alias("rns"),
                 F.sum("trev_mil").cast(MONEY_SUM).alias("trev"))
            .drop("block"))


def build_budget_alignment(budget_rows: DataFrame, params: PaceParams,
                           business_dates: list[dt.date] | None = None) -> DataFrame:
    """Each stay month's budget repeated for every business date.

    ``bg_dt_*`` is the whole stay-month budget; ``bg_ds_*`` the part sold in
    the business date's own month.  Every business date of the grid covers
    the same stay months, so budget rows are expanded over a literal list
    of business dates instead of joined to the grid.
    """
    dates = business_dates or params.business_dates
    first = month_index(F.lit(params.stay_start.year), F.lit(params.stay_start.month))
    last = month_index(F.lit(params.stay_end.year), F.lit(params.stay_end.month))
    in_grid = (F.col("stay_m").between(1, 12)
               & month_index(F.col("stay_y"), F.col("stay_m")).between(first, last))
    expanded = (budget_rows.filter(in_grid & F.col("resort").isNotNull())
                .select("*", F.explode(F.array(*[F.lit(b) for b in dates])).alias("business_date")))
    sold_now = ((F.col("sell_y") == F.year("business_date"))
                & (F.col("sell_m") == F.month("business_date")))
    zero = F.lit(0).cast(MONEY_SUM)
    return (expanded
            .groupBy("business_date", F.col("stay_y").alias("year"), F.col("stay_m").alias("month"),
                     "resort", "account", F.col("sales_group").alias("sale_group"), "sic")
            .agg(F.coalesce(F.sum("rns"), zero).cast(MONEY_SUM).alias("bg_dt_rns"),
                 F.coalesce(F.sum("trev"), zero).cast(MONEY_SUM).alias("bg_dt_trev"),
                 F.coalesce(F.sum(F.when(sold_now, F.col("rns"))), zero).cast(MONEY_SUM)
                  .alias("bg_ds_rns"),
                 F.coalesce(F.sum(F.when(sold_now, F.col("trev"))), zero).cast(MONEY_SUM)
                  .alias("bg_ds_trev")))


def build_budget_run_rate(alignment: DataFrame) -> DataFrame:
    """Daily sell target and the daily rate still required per stay month.

    The sell budget is spread over the business month's days; the whole
    stay budget (not the shortfall) over the days left to the stay month's
    end, NULL on its last day and negative once it is past.
    """
    month_days = F.dayofmonth(F.last_day("business_date")).cast("double")
    stay_end = F.last_day(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)))
    days_left = F.datediff(stay_end, F.col("business_date")).cast("double")

    def per_day(c: str, days: Column) -> Column:
        return F.when(days != 0, F.col(c).cast("double") / days)

    return alignment.select(*PACE_KEYS[:3], *["resort", "account", "sale_group", "sic"],
                            per_day("bg_ds_rns", month_days).alias("ds_rns_d"),
                            per_day("bg_ds_trev", month_days).alias("ds_trev_d"),
                            per_day("bg_dt_rns", days_left).alias("require_rns"),
                            per_day("bg_dt_trev", days_left).alias("require_trev"))


# --------------------------------------------------------------------------
# Labels and departments


def build_horizon_labels(spark: SparkSession, params: PaceParams) -> DataFrame:
    """Horizon bucket and display month per business date and stay month."""
    months = (build_date_grid(spark, params)
              .select("business_date", F.year("stay_date").cast("bigint").alias("year"),
                      F.month("stay_date").cast("bigint").alias("month"))
              .filter(F.col("year") >= params.report_year_floor)
              .distinct())
    y, m = F.col("year"), F.col("month")
    return months.select("business_date", "year", "month",
                         horizon_bucket(F.col("business_date"), y, m).alias("type"),
                         month_label(y, m).alias("month_type"))


def horizon_bucket(business_date: Column, year: Column, month: Column) -> Column:
    """Stay month before the business month, within it or the three after
    (a stay month next year counts when the business month is 9 or more
    months later in the year), or further ahead."""
    by, bm = F.year(business_date), F.month(business_date)
    return (F.when(month_index(year, month) < month_index(by, bm), F.lit("Last months"))
            .when(((year == by) & month.between(bm, bm + 3)) | ((year == by + 1) & (bm - month > 8)),
                  F.lit("Current & next 3 months"))
            .otherwise(F.lit("Next months")))


def build_department_resorts(property_map: DataFrame) -> DataFrame:
    """Resort codes of the sales departments the pace report covers."""
    return (property_map
            .filter(F.col("pkd").isin(list(labels.PACE_DEPARTMENTS)) & F.col("property_code").isNotNull())
            .select("property_code").distinct())


def merged_resort(c: Column) -> Column:
    expr = None
    for source, target in labels.RESORT_MERGES.items():
        expr = F.when(c == source, F.lit(target)) if expr is None else expr.when(c == source, F.lit(target))
    return expr.otherwise(c) if expr is not None else c


def build_department_revenue(position: DataFrame, alignment: DataFrame, departments: DataFrame,
                             params: PaceParams) -> DataFrame:
    """Monthly revenue in millions and stay-month budget for the departments.

    Rows are kept when their resort, before merging, belongs to a covered
    department; the merged-away resort is then reported under its target.
    Budget-only keys survive because the two inputs are appended before
    the final sum.
    """
    allowed = departments.select(F.col("property_code").alias("resort"))
    facts = position.select(*PACE_KEYS, "rns", "total_rev",
                            F.lit(None).cast(MONEY_SUM).alias("budget"))
    budget = alignment.select(*PACE_KEYS, F.lit(None).cast(CREDITED).alias("rns"),
                              F.lit(None).cast(CREDITED).alias("total_rev"),
                              F.col("bg_dt_trev").alias("budget"))
    rows = (facts.unionByName(budget)
            .filter(F.col("year") >= params.report_year_floor)
            .join(allowed, on="resort", how="left_semi")
            .withColumn("resort", merged_resort(F.col("resort"))))
    return (rows.groupBy(*PACE_KEYS)
            .agg(F.coalesce(F.sum("rns").cast("double"), F.lit(0.0)).alias("rns"),
                 (F.coalesce(F.sum("total_rev").cast("double"), F.lit(0.0))
                  / F.lit(float(params.money_unit))).alias("total_rev"),
                 F.coalesce(F.sum("budget").cast("double"), F.lit(0.0)).alias("budget")))


# --------------------------------------------------------------------------
# The full pace frame and the published report

WIDE_KEYS = ["business_date", "year", "month", "type", "month_type", *REPORT_KEYS]
# Measures of the full frame, in published order, with whether the value is
# revenue reported in millions.
FACT_MEASURES = [("rns", False), ("trev", True), ("rns_stly", False), ("trev_stly", True),
                 ("pu_rns_d", False), ("pu_trev_d", True), ("pu_rns_w", False), ("pu_trev_w", True),
                 ("pu_rns_m", False), ("pu_trev_m", True)]
BUDGET_MEASURES = ["bg_dt_rns", "bg_dt_trev", "bg_ds_rns", "bg_ds_trev"]
RUN_RATES = ["ds_rns_d", "ds_trev_d", "require_rns", "require_trev"]
ALL_LENSES = [CURRENT, LAST_YEAR, DAY_AGO, WEEK_AGO, MONTH_START]


def report_window(params: PaceParams) -> PaceParams:
    """The parameters with stay dates starting no earlier than the first
    reported year, so stays the report drops are never read or expanded."""
    floor = dt.date(params.report_year_floor, 1, 1)
    return dataclasses.replace(params, stay_start=max(params.stay_start, floor))


def department_credit(credit: DataFrame, departments: DataFrame) -> DataFrame:
    """Credited rows of the covered departments' resorts, the merged-away
    resort then reported under its target.

    The department test sees the resort before the merge.  The department
    list comes from the fixed-size property sheet, so the semi join is
    broadcast by Spark's size check.
    """
    allowed = departments.select(F.col("property_code").alias("resort"))
    return (credit.join(allowed, on="resort", how="left_semi")
            .withColumn("resort", merged_resort(F.col("resort"))))


FACT_SOURCES = ("booked_snapshots", "stay_stats", "ledger_postings")


def department_sources(sources: dict[str, DataFrame], departments: DataFrame) -> dict[str, DataFrame]:
    """The sources with fact rows narrowed to the covered departments' resorts.

    Crediting keeps each row's resort, so narrowing at the scan gives the
    same report while every later join, explode and shuffle sees only the
    covered resorts.
    """
    allowed = departments.select(F.col("property_code").alias("resort"))
    return {**sources, **{name: sources[name].join(allowed, on="resort", how="left_semi")
                          for name in FACT_SOURCES}}


def build_pace_wide(positions: DataFrame, alignment: DataFrame, departments: DataFrame,
                    params: PaceParams) -> DataFrame:
    """Every pace measure per business date, stay month, resort and owner.

    ``positions`` holds the five lens sums of the department rows (resorts
    already merged); ``alignment`` the budgets per business date.  The two
    are appended and summed once, so a key seen by any lens or any budget
    keeps a row, its other measures 0.  Pickups are the current position
    minus the position a day, a week and the month start ago.  Revenue
    facts are in millions; budgets are already.  Run rates spread the
    budget sold this month over the business month's days, and the whole
    stay-month budget over the days left to the stay month's end (NULL on
    its last day).
    """
    zero = F.lit(0).cast(CREDITED)

    def lens_sum(measure: str, lens: str) -> Column:
        return F.coalesce(F.col(f"{measure}_{lens}"), zero)

    def pickup(measure: str, lens: str) -> Column:
        return lens_sum(measure, "cur") - lens_sum(measure, lens)

    no_budget = [F.lit(None).cast(MONEY_SUM).alias(b) for b in BUDGET_MEASURES]
    facts = positions.select(
        *PACE_KEYS,
        lens_sum("rns", "cur").alias("rns"), lens_sum("total_rev", "cur").alias("trev"),
        lens_sum("rns", "ly").alias("rns_stly"), lens_sum("total_rev", "ly").alias("trev_stly"),
        pickup("rns", "d").alias("pu_rns_d"), pickup("total_rev", "d").alias("pu_trev_d"),
        pickup("rns", "w").alias("pu_rns_w"), pickup("total_rev", "w").alias("pu_trev_w"),
        pickup("rns", "m").alias("pu_rns_m"), pickup("total_rev", "m").alias("pu_trev_m"),
        *no_budget)
    budget = (department_credit(alignment, departments)
              .select(*PACE_KEYS, *[F.lit(None).cast(CREDITED).alias(m) for m, _ in FACT_MEASURES],
                      *BUDGET_MEASURES))
    sums = (facts.unionByName(budget)
            .filter(F.col("year") >= params.report_year_floor)
            .groupBy(*PACE_KEYS)
            .agg(*[F.sum(m).alias(m) for m, _ in FACT_MEASURES],
                 *[F.sum(b).alias(b) for b in BUDGET_MEASURES]))

    unit = F.lit(float(params.money_unit))

    def published(measure: str, millions: bool) -> Column:
        value = F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
        return (value / unit if millions else value).alias(measure)

    month_days = F.dayofmonth(F.last_day("business_date")).cast("double")
    stay_end = F.last_day(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)))
    days_left = F.datediff(stay_end, F.col("business_date")).cast("double")

    def per_day(budget_col: str, days: Column) -> Column:
        return F.when(days != 0, F.coalesce(F.col(budget_col).cast("double"), F.lit(0.0)) / days)

    y, m = F.col("year"), F.col("month")
    return sums.select(
        "business_date", "year", "month",
        horizon_bucket(F.col("business_date"), y, m).alias("type"),
        month_label(y, m).alias("month_type"), *REPORT_KEYS,
        *[published(m, millions) for m, millions in FACT_MEASURES],
        *[published(b, False) for b in BUDGET_MEASURES],
        per_day("bg_ds_rns", month_days).alias("ds_rns_d"),
        per_day("bg_ds_trev", month_days).alias("ds_trev_d"),
        per_day("bg_dt_rns", days_left).alias("require_rns"),
        per_day("bg_dt_trev", days_left).alias("require_trev"))


REPORT_COLUMNS = ["business_date", "month_type", "channels", "total_rev", "budget", "resort",
                  "property_name", "sale_group", "sic", "year", "month", "destination"]


def build_pace_report(wide: DataFrame, property_map: DataFrame) -> DataFrame:
    """The published pace report: revenue in millions and stay-month budget
    per account (``channels``) with the property's name and destination.

    The name comes from the property sheet's distinct rows, less the
    merged-away codes; a code listed with two different rows reports twice.
    """
    merged_away = list(labels.RESORT_MERGES)
    names = (property_map
             .filter(~F.col("property_code").isin(merged_away))
             .select("property_code", "region", "brand", "full_name", "short_name", "new_region", "pkd")
             .distinct()
             .select(F.col("property_code").alias("_code"), F.col("full_name").alias("property_name")))
    joined = wide.join(names, wide["resort"] == names["_code"], "left")
    return joined.select("business_date", "month_type", F.col("account").alias("channels"),
                         F.col("trev").alias("total_rev"), F.col("bg_dt_trev").alias("budget"),
                         "resort", "property_name", "sale_group", "sic", "year", "month",
                         classify(F.col("property_name"), labels.DESTINATION_RULES).alias("destination"))


# --------------------------------------------------------------------------
# Jobs

PACE_SOURCES = ("booked_snapshots", "stay_stats", "ledger_postings", "market_segments",
                "rate_commissions", "property_map", "profile_owners")


def _pace_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, *PACE_SOURCES)


def booked_ledger_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-the-books nights and revenue per snapshot day and credited profile."""
    s = read_tables(spark, source_dir, "booked_snapshots", "market_segments",
                    "rate_commissions", "property_map")
    return build_booked_ledger(s["booked_snapshots"], s["market_segments"],
                               s["rate_commissions"], s["property_map"])


def actuals_ledger_daily(spark: SparkSession, source_dir: str,
                         params: PaceParams = PaceParams()) -> DataFrame:
    """Stayed nights and eligible posted revenue per stay day."""
    s = read_tables(spark, source_dir, "stay_stats", "ledger_postings", "market_segments",
                    "rate_commissions", "property_map")
    return build_actuals_ledger(s["stay_stats"], s["ledger_postings"], s["market_segments"],
                                s["rate_commissions"], s["property_map"], params.as_of)


def ledger_owner_credit(spark: SparkSession, source_dir: str,
                        params: PaceParams = PaceParams()) -> DataFrame:
    """Booked and actual ledgers credited to accounts and sales owners."""
    credit = credited_ledgers(_pace_sources(spark, source_dir), params)
    return credit.select("ledger", "business_date", "resort", "stay_date", "account", "sale_group",
                         "sic", _as_double(F.col("rns")).alias("rns"),
                         _as_double(F.col("total_rev")).alias("total_rev"))


def _lens_job(spark: SparkSession, source_dir: str, params: PaceParams,
              lenses: list[Lens]) -> DataFrame:
    credit = credited_ledgers(_pace_sources(spark, source_dir), params,
                              snapshot_dates=_cutoffs(params, lenses), aggregate=False)
    return build_lens_positions(credit, params, lenses)


def pace_position(spark: SparkSession, source_dir: str,
                  params: PaceParams = PaceParams()) -> DataFrame:
    """Position on the books plus actuals known so far."""
    positions = _lens_job(spark, source_dir, params, [CURRENT])
    return build_position(positions).select(*PACE_KEYS, _as_double(F.col("rns")).alias("rns"),
                                            _as_double(F.col("total_rev")).alias("total_rev"))


def pace_last_year(spark: SparkSession, source_dir: str,
                   params: PaceParams = PaceParams()) -> DataFrame:
    """Same-time-last-year position per business date and stay month."""
    positions = _lens_job(spark, source_dir, params, [LAST_YEAR])
    return (positions.filter(F.col("ly_rows") > 0)
            .select(*PACE_KEYS, _as_double(F.col("rns_ly")).alias("rns_ly"),
                    _as_double(F.col("total_rev_ly")).alias("total_rev_ly")))


def pace_pickup(spark: SparkSession, source_dir: str,
                params: PaceParams = PaceParams()) -> DataFrame:
    """Pickup against a day ago, a week ago and the first of the month."""
    positions = _lens_job(spark, source_dir, params, [CURRENT, DAY_AGO, WEEK_AGO, MONTH_START])
    zero = F.lit(0).cast(CREDITED)

    def pickup(measure: str, lens: str) -> Column:
        return _as_double(F.coalesce(F.col(f"{measure}_cur"), zero)
                          - F.coalesce(F.col(f"{measure}_{lens}"), zero))

    return positions.select(*PACE_KEYS,
                            pickup("rns", "d").alias("pu_rns_d"), pickup("total_rev", "d").alias("pu_trev_d"),
                            pickup("rns", "w").alias("pu_rns_w"), pickup("total_rev", "w").alias("pu_trev_w"),
                            pickup("rns", "m").alias("pu_rns_m"), pickup("total_rev", "m").alias("pu_trev_m"))


def budget_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget rows from the two side-by-side budget blocks."""
    return build_budget_unpivot(read_table(spark, source_dir, "budget_sheet"))


def budget_alignment(spark: SparkSession, source_dir: str,
                     params: PaceParams = PaceParams()) -> DataFrame:
    """Stay-month budgets repeated per business date, in total and sold this month."""
    rows = build_budget_unpivot(read_table(spark, source_dir, "budget_sheet"))
    return build_budget_alignment(rows, params)


def budget_run_rate(spark: SparkSession, source_dir: str,
                    params: PaceParams = PaceParams()) -> DataFrame:
    """Daily sell target and required daily rate per business date and stay month."""
    return build_budget_run_rate(budget_alignment(spark, source_dir, params))


def department_resorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resort codes of the two sales departments the pace report covers."""
    return build_department_resorts(read_table(spark, source_dir, "property_map"))


def sales_group_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The profile-to-sales-owner mapping without duplicate rows, stored whole."""
    owners = read_table(spark, source_dir, "profile_owners").distinct()
    return overwrite_table(owners, target or job_dir(spark, "sales_group_dimension"))


def department_revenue_for(sources: dict[str, DataFrame], budget_sheet: DataFrame,
                           params: PaceParams, business_dates: list[dt.date] | None = None) -> DataFrame:
    """Department revenue and budget for some or all of the business dates."""
    dates = business_dates or params.business_dates
    window = report_window(params)
    departments = build_department_resorts(sources["property_map"])
    credit = credited_ledgers(department_sources(sources, departments), window,
                              snapshot_dates=sorted(set(dates)), aggregate=False)
    position = build_position(build_lens_positions(credit, window, [CURRENT], dates))
    alignment = build_budget_alignment(build_budget_unpivot(budget_sheet), window, dates)
    return build_department_revenue(position, alignment, departments, window)


def pace_department_revenue(spark: SparkSession, source_dir: str,
                            params: PaceParams = PaceParams()) -> DataFrame:
    """Monthly revenue in millions and stay-month budget for the two departments."""
    return department_revenue_for(_pace_sources(spark, source_dir),
                                  read_table(spark, source_dir, "budget_sheet"), params)


def pace_wide_for(sources: dict[str, DataFrame], budget_sheet: DataFrame,
                  params: PaceParams) -> DataFrame:
    """The full pace frame from the raw sources."""
    window = report_window(params)
    departments = build_department_resorts(sources["property_map"])
    credit = credited_ledgers(department_sources(sources, departments), window, snapshot_dates=_cutoffs(window, ALL_LENSES),
                              aggregate=False)
    positions = build_lens_positions(department_credit(credit, departments), window, ALL_LENSES)
    alignment = build_budget_alignment(build_budget_unpivot(budget_sheet), window)
    return build_pace_wide(positions, alignment, departments, window)


def sales_pace_wide(spark: SparkSession, source_dir: str,
                    params: PaceParams = PaceParams()) -> DataFrame:
    """Position, last year, pickups, budgets and run rates, nights and revenue,
    per business date, stay month, resort, account and owner."""
    return pace_wide_for(_pace_sources(spark, source_dir),
                         read_table(spark, source_dir, "budget_sheet"), params)


def sales_pace_report(spark: SparkSession, source_dir: str,
                      params: PaceParams = PaceParams()) -> DataFrame:
    """The published pace report with property names and destinations."""
    sources = _pace_sources(spark, source_dir)
    wide = pace_wide_for(sources, read_table(spark, source_dir, "budget_sheet"), params)
    return build_pace_report(wide, sources["property_map"])


def append_pace_day(spark: SparkSession, source_dir: str, target: str, business_date: dt.date,
                    params: PaceParams = PaceParams()) -> None:
    """Write one business date's department pace rows, replacing that date only.

    The stored table is partitioned by business date and written with
    dynamic partition overwrite, so the date's partition is swapped in at
    commit: a failed run leaves the stored date as it was.
    """
    rows = department_revenue_for(_pace_sources(spark, source_dir),
                                  read_table(spark, source_dir, "budget_sheet"), params,
                                  [business_date])
    overwrite_partitions(rows, target, "business_date", [business_date])


PACE_COLUMNS = [*PACE_KEYS, "rns", "total_rev", "budget"]


def pace_daily_append(spark: SparkSession, source_dir: str, target: str | None = None,
                      params: PaceParams = PaceParams()) -> DataFrame:
    """Append each business date of the report window, one run per date."""
    target = target or job_dir(spark, "pace_daily_append")
    for day in params.business_dates:
        append_pace_day(spark, source_dir, target, day, params)
    return read_stored(spark, target).select(*PACE_COLUMNS)


def snapshot_partition_load(spark: SparkSession, source_dir: str, target: str | None = None,
                            dates: list[dt.date] | None = None) -> DataFrame:
    """Store booked snapshots partitioned by business date, then summarise the store.

    ``dates`` limits a load to some business dates and replaces only those,
    also where the source has no rows for them any more.  Without it the
    whole table is replaced.
    """
    target = target or job_dir(spark, "snapshot_partition_load")
    snapshots = read_table(spark, source_dir, "booked_snapshots")
    if dates is not None:
        snapshots = snapshots.filter(F.col("business_date").isin(dates))
    overwrite_partitions(snapshots, target, "business_date", dates)
    stored = read_stored(spark, target)
    return (stored.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))


def posting_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load ledger postings, setting aside rows that cannot be credited."""
    target = target or job_dir(spark, "posting_quarantine")
    postings = read_table(spark, source_dir, "ledger_postings")
    checks = [
        ("missing trx_date", F.col("trx_date").isNull()),
        ("missing resort", F.col("resort").isNull() | (F.trim(F.col("resort")) == "")),
        ("missing net_amount", F.col("net_amount").isNull()),
    ]
    return split_quarantine(postings, checks, target)
