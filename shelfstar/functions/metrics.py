"""Exact metric helpers.

Means, shares and scores are computed in decimal arithmetic and rounded once,
half up (away from zero), as a warehouse database does. Spark's `avg` of a
decimal first rounds to a fixed number of places, which can flip the second
decimal; `avg` of an integer is a double. These helpers avoid both.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Integer sums are widened to this before dividing, which keeps 18 fractional
# digits in the quotient.
_INT_SUM = DecimalType(20, 0)


def threshold(value: float | int) -> Column:
    """A comparison constant for decimal columns: a float becomes an exact
    decimal literal, so the comparison stays decimal (and reaches Parquet
    filters) instead of casting the column to double."""
    if isinstance(value, float):
        return F.lit(Decimal(repr(value)))
    return F.lit(value)


def exact_mean(c: Column, places: int = 2, integral: bool = False) -> Column:
    """Mean of the non-null values of `c`, rounded half up to `places`.

    `integral` marks an integer column, whose sum is widened to a decimal so
    the quotient is exact enough to round once. Null when there are no
    non-null values.
    """
    total = F.sum(c)
    if integral:
        total = total.cast(_INT_SUM)
    return F.round(F.try_divide(total, F.count(c).cast(_INT_SUM)), places)


def exact_mean_double(c: Column, places: int = 2, integral: bool = False) -> Column:
    return exact_mean(c, places, integral).cast("double")


def share_pct(matching: Column, places: int = 2) -> Column:
    """100 x (rows where `matching` is true) / (all rows), rounded half up.

    A null condition counts as not matching. The quotient keeps 14 fractional
    digits, enough to round once exactly for any realistic row count.
    """
    hits = F.count_if(F.coalesce(matching, F.lit(False)))
    return ratio_pct(hits, F.count(F.lit(1)), places)


def ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 x numerator / denominator for integer counts, rounded half up, as a
    double; null when the denominator is 0."""
    num = numerator.cast(_INT_SUM) * F.lit(100)
    return F.round(F.try_divide(num, denominator.cast(_INT_SUM)), places).cast("double")


def value_score(rating: Column, rating_count: Column, price: Column, places: int = 4) -> Column:
    """rating x rating_count / price, exact and rounded half up; null when the
    price is 0 or null."""
    numerator = rating * rating_count.cast(DecimalType(10, 0))
    return F.round(F.try_divide(numerator, F.nullif(price, F.lit(0))), places)


def round_whole(c: Column) -> Column:
    """Round half up to a whole number (4.5 gives 5, 4.49 gives 4)."""
    return F.round(c, 0).cast("int")


# Discount bands: below 20 is low, below 50 medium, everything else (exactly
# 50 and missing discounts included) high.
DISCOUNT_BANDS = (
    (20, "Low Discount (0-20%)"),
    (50, "Medium Discount (20-50%)"),
)
DISCOUNT_TOP_BAND = "High Discount (50%+)"

# Price segments by selling price: upper bounds (exclusive) and labels; the
# last label also takes missing prices.
PRICE_SEGMENTS = (
    (500, "Budget (0-500)"),
    (2000, "Mid-Range (500-2000)"),
    (5000, "Premium (2000-5000)"),
)
PRICE_TOP_SEGMENT = "Luxury (5000+)"


def band(c: Column, bounds: tuple[tuple[int, str], ...], otherwise: str) -> Column:
    """Searched CASE over ascending exclusive upper bounds; nulls fall through
    to `otherwise`."""
    expr = None
    for upper, label in bounds:
        cond = c < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def discount_band(discount: Column) -> Column:
    return band(discount, DISCOUNT_BANDS, DISCOUNT_TOP_BAND)


def price_segment(price: Column) -> Column:
    return band(price, PRICE_SEGMENTS, PRICE_TOP_SEGMENT)
