"""Best row per key.

`row_number() == 1` over a window partitioned by the key is planned by Spark
as a partial `WindowGroupLimit` before the shuffle and a final one after it,
so each map task forwards at most one row per key: a product that holds a
large share of the feed does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.quality import QualityError


def best_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Dedup order: most ratings (a missing count lowest), then highest rating, then
# earliest feed line.
def product_order() -> list[Column]:
    return [
        F.col("rating_count_num").desc_nulls_last(),
        F.col("rating_num").desc_nulls_last(),
        F.col("feed_row").asc_nulls_last(),
    ]


def dedup_parsed(parsed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One parsed listing row per product_id (and `extra_keys`); rows without
    a product_id are dropped. Ids compare exactly."""
    return best_row(
        parsed.where(F.col("product_id").isNotNull()),
        [*extra_keys, "product_id"],
        product_order(),
    )


def best_surviving(flagged: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The best row per product_id (and `extra_keys`) among rows that break
    no quarantine rule (`broken` is empty).

    Rejection is the first sort key rather than a filter below the window:
    a filter on the rules would be pushed beneath the parsing projection and
    re-run every parser inside the predicate. Here the rules are evaluated
    once per row, the window keeps the best surviving row first, and groups
    whose rows were all rejected are dropped after it."""
    ok = F.size("broken") == 0
    ranked = best_row(
        flagged.where(F.col("product_id").isNotNull()),
        [*extra_keys, "product_id"],
        [ok.desc(), *product_order()],
    )
    return ranked.where(ok)


def dedup_products(parsed: DataFrame) -> DataFrame:
    """The deduplicated listing rows with parsed measures and the normalised
    category path."""
    best = dedup_parsed(parsed)
    return best.select(
        "product_id",
        "feed_row",
        "product_name",
        "category_path",
        F.col("discounted_price_num").alias("discounted_price"),
        F.col("actual_price_num").alias("actual_price"),
        F.col("rating_num").alias("rating"),
        F.col("rating_count_num").alias("rating_count"),
        "ingestion_date",
    )


def assert_unique(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Raise when a key value remains on two rows."""
    if df.groupBy(key).count().where(F.col("count") > 1).limit(1).count():
        raise QualityError(f"duplicate {key} values remain after dedup")
    return df
