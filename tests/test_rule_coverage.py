"""Every rule of each rule set is the first match for some value in the
tables, so no rule is dead and the comparisons exercise all of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paceworks.functions import labels
from paceworks.functions.rules import Rule, classify
from paceworks.plans import orders, reservations
from paceworks.sources.tables import read_table
from tests.conftest import data_dir

SOURCE = "sf0.01"


def _missed(df, column, rules):
    """Indexes of rules that are never the first match in ``column``."""
    indexed = [Rule(r.kind, r.pattern, i) for i, r in enumerate(rules)]
    hit = {row[0] for row in df.select(classify(column, indexed)).distinct().collect()}
    return [i for i in range(len(rules)) if i not in hit]


CASES = {
    "order channel": ("raw_orders", lambda: F.col("Channel"), labels.ORDER_CHANNEL_LABELS),
    "reservation channel": ("crs_reservations", lambda: F.col("distribution_channel"),
                            labels.RESERVATION_CHANNEL_RULES),
    "channel dimension": ("crs_reservations", lambda: F.col("distribution_channel"),
                          labels.DIMENSION_CHANNEL_RULES),
    "canonical property": ("crs_reservations", lambda: F.col("property_name"),
                           labels.CANONICAL_PROPERTY_RULES),
    "destination": ("property_map", lambda: F.col("full_name"), labels.DESTINATION_RULES),
    "region": ("property_map", lambda: F.col("full_name"), labels.REGION_RULES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_every_rule_is_reached(spark, name):
    table, column, rules = CASES[name]
    assert _missed(read_table(spark, data_dir(SOURCE), table), column(), rules) == []


def test_every_sale_channel_and_basket_label_occurs(spark):
    sale = {r["sale_channels"] for r in orders.sale_channel_label(spark, data_dir(SOURCE)).collect()}
    assert {rule.label for rule in labels.SALE_CHANNEL_LABELS} <= sale
    baskets = {r["order_item_group"] for r in orders.basket_type(spark, data_dir(SOURCE)).collect()}
    assert {rule.label for rule in labels.BASKET_RULES} <= baskets


def test_every_room_class_occurs(spark):
    classes = {r["room_class"] for r in reservations.room_type_class(spark, data_dir(SOURCE)).collect()}
    assert {rule.label for rule in labels.ROOM_CLASS_KEYWORDS} | {labels.ROOM_CLASS_DEFAULT} <= classes
    assert any(c.startswith("VILLA ") and c.endswith(" BED") for c in classes)
