"""Cleaning projections over the raw listing feed.

`parse_listings` adds every parsed field in one narrow projection; the public
operators select from it. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstar.functions import hierarchy as H
from shelfstar.functions.flags import names_where
from shelfstar.functions.parsing import (
    WIDE_DECIMAL,
    parse_discount,
    parse_price,
    parse_rating,
    parse_rating_count,
)
from shelfstar.functions.text import is_blank


class ParseError(ValueError):
    """Raised in strict mode when listing text cannot be parsed."""


def parse_listings(raw: DataFrame, rating_fill: float | int = 0) -> DataFrame:
    """Add parsed measures, parse-failure flags, the normalised category path
    and its segments to the raw feed (after missing-value tokens were
    nulled). The path is computed once and the segments are split from it."""
    sell = parse_price(F.col("discounted_price"))
    lst = parse_price(F.col("actual_price"))
    disc = parse_discount(F.col("discount_percentage"))
    count = parse_rating_count(F.col("rating_count"))
    return raw.withColumns(
        {
            "discounted_price_num": sell.value,
            "discounted_price_failed": sell.failed,
            "actual_price_num": lst.value,
            "actual_price_failed": lst.failed,
            "discount_num": disc.value,
            "discount_failed": disc.failed,
            "rating_num": parse_rating(F.col("rating"), rating_fill),
            "rating_count_num": count.value,
            "rating_count_failed": count.failed,
        }
    ).withColumn("category_path", H.normalised_path(F.col("category"))).withColumn(
        "segments", H.path_segments(F.col("category_path"))
    )


def _fail_if_any(df: DataFrame, flag: str, what: str) -> None:
    bad = df.where(F.col(flag)).limit(1).count()
    if bad:
        raise ParseError(f"unparseable {what} text in the listing feed")


def clean_prices(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Selling and list prices as exact decimals; `price_parse_failed` marks
    rows where non-null text did not parse."""
    out = parsed.select(
        "feed_row",
        F.col("discounted_price_num").alias("discounted_price"),
        F.col("actual_price_num").alias("actual_price"),
        (F.col("discounted_price_failed") | F.col("actual_price_failed")).alias(
            "price_parse_failed"
        ),
    )
    if strict:
        _fail_if_any(out, "price_parse_failed", "price")
    return out


def clean_discount(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Discount on the 0-100 scale as written; never recomputed, never
    range-checked."""
    out = parsed.select(
        "feed_row",
        F.col("discount_num").alias("discount_percentage"),
        F.col("discount_failed").alias("discount_parse_failed"),
    )
    if strict:
        _fail_if_any(out, "discount_parse_failed", "discount")
    return out


def clean_rating(parsed: DataFrame) -> DataFrame:
    """Rating, unrounded; junk or missing is the fill value (0)."""
    return parsed.select("feed_row", F.col("rating_num").alias("rating"))


def clean_rating_count(parsed: DataFrame, strict: bool = False) -> DataFrame:
    out = parsed.select(
        "feed_row",
        F.col("rating_count_num").alias("rating_count"),
        F.col("rating_count_failed").alias("count_parse_failed"),
    )
    if strict:
        _fail_if_any(out, "count_parse_failed", "rating count")
    return out


def drop_missing_ids(
    raw: DataFrame, required: tuple[str, ...] = ("product_id", "product_name")
) -> DataFrame:
    """Remove rows whose required identifiers are null or only white space;
    kept rows are unchanged (not trimmed)."""
    keep = F.lit(True)
    for name in required:
        keep = keep & ~is_blank(F.col(name))
    return raw.where(keep)


def repair_numerics(parsed: DataFrame) -> DataFrame:
    """Correct impossible measures and record which fields changed.

    In order: a negative price becomes null; a selling price above a known list
    price becomes the list price; a discount outside 0-100 is recomputed from
    the (repaired) prices when possible, else null; a rating outside 0-5
    becomes 0.
    """
    sell0 = F.col("discounted_price_num")
    list0 = F.col("actual_price_num")
    disc0 = F.col("discount_num")
    rating0 = F.col("rating_num")
    zero = F.lit(0).cast(WIDE_DECIMAL)

    list1 = F.when(list0 >= zero, list0)
    sell_nonneg = F.when(sell0 >= zero, sell0)
    sell1 = F.when(
        sell_nonneg.isNotNull() & list1.isNotNull() & (sell_nonneg > list1), list1
    ).otherwise(sell_nonneg)

    disc_ok = disc0.between(0, 100)
    recomputed = F.when(
        sell1.isNotNull() & list1.isNotNull() & (list1 > zero),
        F.round(F.lit(100) * (list1 - sell1) / list1, 2),
    ).cast(WIDE_DECIMAL)
    disc1 = F.when(disc0.isNull() | disc_ok, disc0).otherwise(recomputed)
    rating1 = F.when(rating0.between(0, 5), rating0).otherwise(zero)

    repaired = names_where(
        [
            ("discounted_price", ~sell0.eqNullSafe(sell1)),
            ("actual_price", ~list0.eqNullSafe(list1)),
            ("discount_percentage", ~disc0.eqNullSafe(disc1)),
            ("rating", ~rating0.eqNullSafe(rating1)),
        ]
    )
    return parsed.select(
        "feed_row",
        sell1.cast(WIDE_DECIMAL).alias("discounted_price"),
        list1.cast(WIDE_DECIMAL).alias("actual_price"),
        disc1.alias("discount_percentage"),
        rating1.alias("rating"),
        repaired.alias("repaired"),
    )


def narrow(c: Column, precision: int, scale: int, name: str) -> Column:
    """Round half up to the warehouse scale and narrow the type. A value that
    does not fit stops the load with an error that names the column."""
    return _fitting(c, F.round(c, scale).try_cast(DecimalType(precision, scale)), name)


def whole(c: Column, name: str) -> Column:
    """A number as an int; one beyond its range stops the load like `narrow`."""
    return _fitting(c, c.try_cast("int"), name)


def _fitting(value: Column, narrowed: Column, name: str) -> Column:
    too_large = F.raise_error(F.concat(F.lit(f"{name} does not fit the warehouse column: "), value.cast("string")))
    return F.when(value.isNotNull() & narrowed.isNull(), too_large).otherwise(narrowed)
