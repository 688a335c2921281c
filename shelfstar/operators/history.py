"""Warehouse history: changes between weekly fact snapshots.

Rows of one (product_id, ingestion_date) in the fact are copies of one another
(a date loaded twice), so per-product windows hold at most one row per
snapshot date and never grow with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.metrics import exact_mean_double
from shelfstar.operators.dedup import best_row


def price_changes(snapshot: DataFrame) -> DataFrame:
    """Every change of a product's selling price between its consecutive
    snapshot dates (repeated loads count once).

    One shuffle on product_id: copies of a (product, date) row sort next to
    each other, and only the first of them is compared with the previous
    date's row, so no separate distinct pass is needed."""
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    prev = snapshot.select("product_id", "ingestion_date", "discounted_price").withColumns(
        {
            "previous_date": F.lag("ingestion_date").over(w),
            "previous_price": F.lag("discounted_price").over(w),
        }
    )
    change = F.round(
        F.try_divide(
            F.lit(100) * (F.col("discounted_price") - F.col("previous_price")),
            F.nullif(F.col("previous_price"), F.lit(0)),
        ),
        2,
    )
    return prev.where(
        (F.col("previous_date") < F.col("ingestion_date"))
        & F.col("previous_price").isNotNull()
        & F.col("discounted_price").isNotNull()
        & (F.col("previous_price") != F.col("discounted_price"))
    ).select(
        "product_id",
        "ingestion_date",
        "previous_date",
        "previous_price",
        "discounted_price",
        change.cast("double").alias("change_pct"),
    )


def price_history(snapshot: DataFrame) -> DataFrame:
    """The periods in which each product's two prices stayed the same.

    A period starts at the product's first snapshot and wherever a price differs
    from the snapshot before (null equals null). It ends where the next begins;
    the last is open. One shuffle on product_id serves both windows, and a
    repeated load never starts a period because its prices are the same."""
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    prices = ["discounted_price", "actual_price"]
    starts = F.row_number().over(w) == 1
    for price in prices:
        starts = starts | ~F.col(price).eqNullSafe(F.lag(price).over(w))
    periods = snapshot.select("product_id", "ingestion_date", *prices).withColumn("_starts", starts).where("_starts")
    return periods.select(
        "product_id",
        *prices,
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(w).alias("valid_to"),
    )


def snapshot_diff(snapshot: DataFrame) -> DataFrame:
    """Products added, dropped and kept between consecutive snapshot dates.

    Presence is reduced to distinct (product, date) pairs; a per-product lag
    tells whether the product was also in the previous snapshot date. Only
    per-date totals (one row per snapshot date) meet in a final small
    window."""
    present = snapshot.select("product_id", "ingestion_date").distinct()
    dates = present.select("ingestion_date").distinct()
    # One row per snapshot date: small by construction.
    date_order = dates.withColumn(
        "previous_date", F.lag("ingestion_date").over(Window.orderBy("ingestion_date"))
    )
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    flagged = present.withColumn("_prev_seen", F.lag("ingestion_date").over(w)).join(
        F.broadcast(date_order), "ingestion_date"
    )
    per_date = flagged.groupBy("ingestion_date", "previous_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_prev_seen") == F.col("previous_date")).alias("kept"),
    )
    by_date = Window.orderBy("ingestion_date")
    return per_date.select(
        "ingestion_date",
        "previous_date",
        F.col("products").cast("bigint"),
        (F.col("products") - F.col("kept")).cast("bigint").alias("added"),
        F.coalesce(F.lag("products").over(by_date) - F.col("kept"), F.lit(0)).cast("bigint").alias("dropped"),
        F.col("kept").cast("bigint"),
    )


def weekly_category_trends(snapshot: DataFrame, category: DataFrame) -> DataFrame:
    """Per snapshot date and main category: rows, mean rating and mean
    discount, with exact repeated fact rows counted once."""
    return (
        snapshot.distinct()
        .join(category, "category_key", "inner")
        .groupBy("ingestion_date", "cat_l1")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            exact_mean_double(F.col("rating")).alias("avg_rating"),
            exact_mean_double(F.col("discount_percentage")).alias("avg_discount"),
        )
    )


def current_product_state(snapshot: DataFrame) -> DataFrame:
    """Each product's row from its latest snapshot date (a partial per-task
    limit runs before the shuffle)."""
    return best_row(snapshot, ["product_id"], [F.col("ingestion_date").desc()]).select(
        *snapshot.columns
    )


def snapshot_double_loads(snapshot: DataFrame) -> DataFrame:
    """Per snapshot date: rows, distinct rows (nulls equal), repeated rows
    and distinct products."""
    groups = snapshot.groupBy(*snapshot.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("ingestion_date").agg(
        F.sum("_n").cast("bigint").alias("fact_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
    )


def rewrite_without_repeats(snapshot: DataFrame, dates: list, out_path: str) -> None:
    """Rewrite the given snapshot dates without exact repeated rows, replacing
    only those dates' partitions of a date-partitioned fact at `out_path`."""
    if not dates:
        return
    (
        snapshot.where(F.col("ingestion_date").isin(*dates))
        .distinct()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(out_path)
    )
