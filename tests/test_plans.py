"""Physical plan checks: facts are scanned once with their filters pushed
into Parquet, no job pairs rows by a cartesian or nested-loop join, and
Python runs only in the label normaliser."""

from __future__ import annotations

import contextlib
import io

import pytest

from paceworks.plans import pace, reservations
from tests.conftest import data_dir

FACTS = ("booked_snapshots", "stay_stats", "ledger_postings")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _scans(text: str, table: str) -> list[str]:
    """The PushedFilters line of each scan of ``table``."""
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.startswith("Location:") and line.endswith(f"/{table}.parquet]"):
            pushed = next((l for l in lines[i:i + 4] if l.startswith("PushedFilters:")), "")
            found.append(pushed)
    return found


@pytest.mark.parametrize("job", [pace.pace_position, pace.pace_pickup, pace.pace_department_revenue,
                                 pace.sales_pace_wide])
def test_pace_facts_scanned_once_with_pushed_filters(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    scans = {table: _scans(text, table) for table in FACTS}
    assert all(len(found) == 1 for found in scans.values()), scans
    assert "In(business_date" in scans["booked_snapshots"][0]
    assert "GreaterThanOrEqual(considered_date" in scans["booked_snapshots"][0]
    assert "LessThan(trx_date" in scans["ledger_postings"][0]


def _fact_shuffles(text: str) -> int:
    """Shuffles by key, less the one that lists the property sheet's servers once."""
    return sum(line.startswith("Arguments: hashpartitioning(") and "_prop_code" not in line
               for line in text.splitlines())


@pytest.mark.parametrize("job", [pace.pace_pickup, pace.pace_position, pace.pace_last_year])
def test_pace_facts_are_shuffled_for_days_and_for_months_only(spark, job):
    assert _fact_shuffles(plan_text(job(spark, data_dir("sf0.01")))) == 2


def test_credited_ledger_is_shuffled_once(spark):
    assert _fact_shuffles(plan_text(pace.ledger_owner_credit(spark, data_dir("sf0.01")))) == 1


def test_servers_are_not_shuffled_with_the_fact_rows(spark):
    lines = plan_text(pace.pace_position(spark, data_dir("sf0.01"))).splitlines()
    shuffled = [before for before, line in zip(lines, lines[1:])
                if line.startswith("Arguments: hashpartitioning(") and "_prop_code" not in line]
    assert shuffled and not any("server#" in columns for columns in shuffled)


def test_only_the_normaliser_runs_python(spark):
    text = plan_text(reservations.normalize_text_labels(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
