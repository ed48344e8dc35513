"""Ordered, first-match-wins classification rules.

A rule set is data: a list of ``Rule`` tests, each with the label it gives.
``classify`` turns the list into one ``CASE WHEN`` chain, evaluated inside
whole-stage code generation.  Tests are exact and case-sensitive unless a
rule says otherwise; a NULL input fails every test and gets the default.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One test on a column and the label it gives.

    kind is one of ``equals``, ``in``, ``startswith``, ``contains``,
    ``like`` (SQL LIKE pattern), ``regex`` (found anywhere, Java syntax),
    ``all_contain`` (every substring present).
    """

    kind: str
    pattern: Any
    label: Any

    def test(self, c: Column) -> Column:
        if self.kind == "equals":
            return c == F.lit(self.pattern)
        if self.kind == "in":
            return c.isin(list(self.pattern))
        if self.kind == "startswith":
            return c.startswith(self.pattern)
        if self.kind == "contains":
            return c.contains(self.pattern)
        if self.kind == "like":
            return c.like(self.pattern)
        if self.kind == "regex":
            return c.rlike(self.pattern)
        if self.kind == "all_contain":
            test = F.lit(True)
            for part in self.pattern:
                test = test & c.contains(part)
            return test
        raise ValueError(f"unknown rule kind {self.kind!r}")


def classify(c: Column, rules: Sequence[Rule], default: Any = None) -> Column:
    """First matching rule's label, else ``default`` (a value or a Column)."""
    if not rules:
        return default if isinstance(default, Column) else F.lit(default)
    expr = None
    for rule in rules:
        label = rule.label if isinstance(rule.label, Column) else F.lit(rule.label)
        expr = F.when(rule.test(c), label) if expr is None else expr.when(rule.test(c), label)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def equals_rules(pairs: Iterable[tuple[Any, Any]]) -> list[Rule]:
    """Rules for an exact lookup given as (value, label) pairs."""
    return [Rule("equals", value, label) for value, label in pairs]
