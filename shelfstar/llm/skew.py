"""Joins and row tags that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.sources.storage import materialize

# Fewer than this many keys can each hold more than 1/HOT_KEYS of all rows, so
# the table of such keys has a size bound that does not depend on the data.
HOT_KEYS = 1000


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores added until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def join_by_size(
    rows: DataFrame, groups: DataFrame, key: str, size: str, total: int
) -> DataFrame:
    """Inner join of many `rows` with one row of `groups` per `key`, where
    column `size` of `groups` says how many rows the key has and `total` how
    many there are at all.

    Keys with more than 1/HOT_KEYS of the rows are broadcast (there are fewer
    than HOT_KEYS of them), so their rows stay where they are; all others are
    joined by a shuffle in which no key stands out. Null keys match nothing.
    """
    is_hot = F.col(size) * HOT_KEYS > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    cold = groups.where(~is_hot)
    in_place = rows.join(hot, key)
    shuffled = rows.join(hot.select(key), key, "left_anti").join(cold, key)
    return in_place.unionByName(shuffled)


def tag_rows(df: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """`df` written to `folder` with a unique long per row, and that column's
    name. Repeated rows, and rows without an id, can then be told apart; the
    written numbers do not change when a lost task runs again."""
    name = free_name(df, "row_number")
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), folder), name
