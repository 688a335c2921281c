"""Parsers for the scraped listing text: prices, discount, rating and the
number of ratings.

Each parser returns a `Parsed` pair of expressions: the exact value, and a
flag that is true when non-null text could not be parsed. Values are parsed
into a wide decimal so quality checks see the unrounded number; narrowing to
the warehouse types happens when the fact is built.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstar.functions.text import (
    DIGITS_PATTERN,
    NUMBER_CAPTURE,
    remove_chars,
    strip_unicode,
)

# Working type for parsed measures: wide enough for any scraped price, with
# room for sub-paisa digits so nothing is rounded before the checks run.
WIDE_DECIMAL = DecimalType(24, 8)

# Characters removed from price text before parsing: the rupee sign and the
# digit-grouping comma (Indian 1,39,900 and Western 139,900 both collapse).
PRICE_STRIP_CHARS = "₹,"

# Characters removed from discount text: the percent sign and commas.
DISCOUNT_STRIP_CHARS = "%,"

# Rating-count text that means "no ratings yet" (empty and the pandas
# spelling of a missing value).
ZERO_COUNT_TOKENS = ("", "nan")


class Parsed(NamedTuple):
    value: Column
    failed: Column


def parse_number_text(c: Column, strip_chars: str = "") -> Parsed:
    """Strip `strip_chars` and edge white space, then read a plain decimal.

    Null stays null and is not a failure; any other text that is not a
    number gives null and `failed = true`.
    """
    text = strip_unicode(remove_chars(c, strip_chars))
    number = F.regexp_extract(text, NUMBER_CAPTURE, 1)
    value = F.nullif(number, F.lit("")).try_cast(WIDE_DECIMAL)
    failed = c.isNotNull() & value.isNull()
    return Parsed(value, failed)


def parse_price(c: Column) -> Parsed:
    """Selling or list price text such as '₹1,39,900' or ' ₹382.40 '."""
    return parse_number_text(c, PRICE_STRIP_CHARS)


def parse_discount(c: Column) -> Parsed:
    """Discount text such as '28%' or '28.0%' on the 0-100 scale; the value is
    never recomputed from the prices and not range-checked here."""
    return parse_number_text(c, DISCOUNT_STRIP_CHARS)


def parse_rating(c: Column, fill: float | int = 0) -> Column:
    """Star rating; junk or missing text becomes `fill` (0 by default), so the
    result is never null."""
    parsed = parse_number_text(c).value
    return F.coalesce(parsed, F.lit(fill).cast(WIDE_DECIMAL))


def parse_rating_count(c: Column) -> Parsed:
    """Number of ratings: commas removed; null, empty or 'nan' give 0; a run of
    ASCII digits gives that integer; anything else is a failure (null)."""
    text = remove_chars(c, ",")
    zero = c.isNull() | text.isin(*ZERO_COUNT_TOKENS)
    value = F.when(zero, F.lit(0).cast("bigint")).when(
        text.rlike(DIGITS_PATTERN), text.try_cast("bigint")
    )
    return Parsed(value, value.isNull())
