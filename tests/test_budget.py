"""Budget alignment and run rates on hand-made budget rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paceworks.plans import pace

ROWS = ("resort string, stay_y bigint, stay_m bigint, sell_y bigint, sell_m bigint, account string, "
        "sales_group string, sic string, rns decimal(38,4), trev decimal(38,4)")


def test_unpivot_keeps_blocks_apart(spark):
    cols = ["resort", "stay_y", "stay_m", "sell_y", "sell_m", "account", "sales_group", "sic", "rns", "trev_mil"]
    schema = ", ".join(f"{c}_{n} {t}" for n in (1, 2) for c, t in zip(cols, [
        "string", "bigint", "bigint", "bigint", "bigint", "string", "string", "string",
        "decimal(20,4)", "decimal(20,4)"]))
    row = ("R1", 2024, 3, 2024, 3, "A", "G", "P", Decimal(1), Decimal(2))
    sheet = spark.createDataFrame([row + row, row + (None,) * 10], schema)
    out = pace.build_budget_unpivot(sheet).collect()
    assert sorted((r["resort"] or "", r["rns"]) for r in out) == [("", None), ("R1", Decimal(1)), ("R1", Decimal(2))]
