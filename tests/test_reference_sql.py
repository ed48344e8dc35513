"""Each job whose result is fully determined by its inputs equals its
reference SQL, on the regular tables and on the odd ones (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from paceworks.plans import ( reservations,
                             reservations_sql)
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_package_mix_matches_reference_sql(spark, tables):
    """Room classes come from the room class job, because the SQL engine lacks its label normaliser."""
    source = data_dir(tables)
    tables_ = duckdb_over(source)
    tables_.register("room_classes", reservations.room_type_class(spark, source).toPandas())
    assert_same_rows(reservations.package_mix_by_market(spark, source), tables_, reservations_sql.PACKAGE_MIX_BY_MARKET_SQL)
