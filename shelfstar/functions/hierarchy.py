"""Category hierarchy expressions.

A raw category is a pipe-separated path, root first. It is split once into an
array of clean segments; levels, leaf, depth and the normalised path are all
read from that array, so the (interpreted) higher-order functions run once per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstar.functions.flags import count_true
from shelfstar.functions.text import UNICODE_SPACE_CHARS, UNICODE_SPACE_CLASS

# The category separator and the number of level columns the warehouse holds.
SEPARATOR = "|"
MAX_LEVELS = 7



def level_names(levels: int = MAX_LEVELS) -> list[str]:
    return [f"cat_l{i}" for i in range(1, levels + 1)]


def normalised_path(category: Column) -> Column:
    """The category as clean segments joined by single separators, using one
    regular expression and one character-set trim (both stay in generated
    code): every run of separators together with the white space around it
    becomes one separator, then separators and white space are trimmed from
    both ends. Equal to splitting at every separator, stripping each piece
    and dropping empty pieces. Null counts as empty and gives ''."""
    runs = f"[{UNICODE_SPACE_CLASS}]*(?:[{SEPARATOR}][{UNICODE_SPACE_CLASS}]*)+"
    text = F.regexp_replace(F.coalesce(category, F.lit("")), runs, SEPARATOR)
    return F.trim(text, F.lit(UNICODE_SPACE_CHARS + SEPARATOR))


def path_segments(path_col: Column) -> Column:
    """Segments of a normalised path (an empty array for the empty path).
    An escaped one-character pattern takes Java's non-regex split path, and
    the path is read once."""
    return F.array_remove(F.split(path_col, "\\" + SEPARATOR), "")


def segments(category: Column) -> Column:
    """Split at every separator, strip each piece of Unicode white space and
    drop empty pieces, keeping order. Null counts as empty: the result is an
    empty array, never null."""
    return path_segments(normalised_path(category))


def level(segs: Column, k: int) -> Column:
    """Level k (1 = root) or null when the path is shallower."""
    return F.get(segs, k - 1)


def levels(segs: Column, count: int = MAX_LEVELS) -> list[Column]:
    return [level(segs, k).alias(name) for k, name in enumerate(level_names(count), start=1)]


def leaf(segs: Column) -> Column:
    """Last segment, even past the seventh level; null when there is none."""
    return F.try_element_at(segs, F.lit(-1))


def depth(segs: Column) -> Column:
    return F.size(segs)


def path(segs: Column) -> Column:
    """Segments joined by a single separator; empty string when none."""
    return F.array_join(segs, SEPARATOR)


def too_deep(segs: Column, count: int = MAX_LEVELS) -> Column:
    return F.size(segs) > F.lit(count)


def path_repeat_leaf(segs: Column, count: int = MAX_LEVELS) -> Column:
    """The published warehouse's path: the first `count` levels followed by the
    leaf a second time ('A|B' gives 'A|B|B'); empty when there are no
    segments."""
    repeated = F.concat(F.slice(segs, 1, count), F.array(leaf(segs)))
    return F.when(F.size(segs) > 0, F.array_join(repeated, SEPARATOR)).otherwise(F.lit(""))


def depth_repeat_leaf(segs: Column, count: int = MAX_LEVELS) -> Column:
    """The published warehouse's depth: min(count, n) + 1, or 0 for no
    segments."""
    n = F.size(segs)
    return F.when(n > 0, F.least(n, F.lit(count)) + 1).otherwise(F.lit(0))


def separator_count(path_col: Column) -> Column:
    return F.regexp_count(path_col, F.lit("[" + SEPARATOR + "]"))


def filled_level_count(level_cols: list[Column]) -> Column:
    """Number of non-null values among the level columns."""
    return count_true([c.isNotNull() for c in level_cols])
