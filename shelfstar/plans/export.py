"""Star reports and CSV hand-off: reconcile counts, table summaries and a
headered CSV export that survives a read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.plans.star import Star
from shelfstar.sources.csv import read_csv_as, write_csv

STAR_TABLE_ORDER = ("dim_category", "dim_product", "bridge_product_category", "fact_product_snapshot")

# Primary ordering key of each star table, for previews.
STAR_TABLE_KEYS = {
    "dim_category": ["category_key"],
    "dim_product": ["product_id"],
    "bridge_product_category": ["product_id", "category_key"],
    "fact_product_snapshot": ["product_id"],
}

def star_tables(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_category": star.dim_category,
        "dim_product": star.dim_product,
        "bridge_product_category": star.bridge,
        "fact_product_snapshot": star.fact,
    }


def _counts_row(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(star: Star, show: bool = True) -> DataFrame:
    """Row and column counts of each star table, in table order; with `show`,
    prints each table's first five rows by key."""
    tables = star_tables(star)
    parts = []
    for i, name in enumerate(STAR_TABLE_ORDER):
        df = tables[name]
        if show:
            print(f"== {name} ({len(df.columns)} columns)")
            df.orderBy(*STAR_TABLE_KEYS[name]).limit(5).show(truncate=40)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(i).alias("_order"),
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    return _counts_row(star.kept.sparkSession, parts).orderBy("_order").drop("_order")


def star_reconcile(raw: DataFrame, star: Star) -> DataFrame:
    """One row of counts that must agree: products = bridge rows = fact rows,
    keys 1..categories."""
    counts = [
        raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        star.rejected.agg(F.count(F.lit(1)).alias("quarantined_rows")),
        star.dim_product.agg(F.count(F.lit(1)).alias("products")),
        star.bridge.agg(F.count(F.lit(1)).alias("bridge_rows")),
        star.fact.agg(F.count(F.lit(1)).alias("fact_rows")),
        star.dim_category.agg(
            F.count(F.lit(1)).alias("categories"),
            F.min("category_key").alias("min_key"),
            F.max("category_key").alias("max_key"),
        ),
    ]
    # Each part is one aggregate row; they are combined by position.
    cols = ["raw_rows", "quarantined_rows", "products", "bridge_rows", "fact_rows", "categories", "min_key", "max_key"]
    parts = []
    for df in counts:
        present = set(df.columns)
        parts.append(
            df.select(
                *[
                    (F.col(c) if c in present else F.lit(None)).cast(
                        "int" if c in ("min_key", "max_key") else "bigint"
                    ).alias(c)
                    for c in cols
                ]
            )
        )
    union = _counts_row(raw.sparkSession, parts)
    return union.agg(*[F.max(c).alias(c) for c in cols])


class RoundTripError(AssertionError):
    """Raised when a CSV read-back differs from what was written."""


def csv_export(star: Star, out_dir: str, verify: bool = True) -> DataFrame:
    """Write the four star tables as headered CSV folders (replacing earlier
    output) and report rows written; with `verify`, read each folder back
    and require the same multiset of rows."""
    spark = star.kept.sparkSession
    parts = []
    for i, name in enumerate(STAR_TABLE_ORDER):
        df = star_tables(star)[name]
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        back = read_csv_as(spark, path, df)
        if verify:
            missing = df.exceptAll(back).limit(1).count()
            extra = back.exceptAll(df).limit(1).count()
            if missing or extra:
                raise RoundTripError(f"CSV read-back of {name} differs from the written rows")
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(i).alias("_order"), F.lit(name).alias("table_name"), "rows_written"
            )
        )
    return _counts_row(spark, parts).orderBy("_order").drop("_order")
