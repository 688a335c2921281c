"""Building arrays of rule or field names from boolean conditions without
higher-order functions, so the expression stays in generated code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_names() -> Column:
    return F.array().cast("array<string>")


def names_where(pairs: Iterable[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true (null counts as false), in
    the given order."""
    empty = empty_names()
    no = F.lit(False)
    parts = [F.when(F.coalesce(cond, no), F.array(F.lit(name))).otherwise(empty) for name, cond in pairs]
    return F.concat(*parts) if parts else empty


def count_true(conds: Iterable[Column]) -> Column:
    """Number of true conditions (null counts as false)."""
    total = F.lit(0)
    for c in conds:
        total = total + F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0)
    return total
