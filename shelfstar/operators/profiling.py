"""Feed profiling: column completeness, repetition per delivery day and
products listed under several category paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import hierarchy as H
from shelfstar.functions.metrics import ratio_pct
from shelfstar.functions.text import is_blank


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, rows, nulls and completeness,
    all from a single aggregate pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)
    ]
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `n{i}`" for i, f in enumerate(fields)
    )
    long = df.agg(*aggs).selectExpr(
        "_rows", f"stack({len(fields)}, {stack}) as (column_name, data_type, null_count)"
    )
    return long.select(
        "column_name",
        "data_type",
        F.col("_rows").alias("row_count"),
        "null_count",
        ratio_pct(F.col("_rows") - F.col("null_count"), F.col("_rows")).alias("pct_complete"),
    )


def feed_duplicates_report(raw: DataFrame) -> DataFrame:
    """Per delivery day: rows, repeated lines (same feed_row), distinct and
    repeated product ids (exact text), and null ids.

    Distinct feed lines and ids are counted from a first aggregation to the
    (day, value) grain, which collapses repeats map-side before any
    shuffle."""
    lines = (
        raw.groupBy("ingestion_date", "feed_row")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ingestion_date")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("lines"))
    )
    ids = (
        raw.groupBy("ingestion_date", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ingestion_date")
        .agg(
            F.count("product_id").alias("distinct_ids"),
            F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), F.col("n"))), F.lit(0)).alias("id_rows"),
            F.coalesce(F.sum(F.when(F.col("product_id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        )
    )
    return lines.join(ids, "ingestion_date", "inner").select(
        "ingestion_date",
        F.col("row_count").cast("bigint"),
        (F.col("row_count") - F.col("lines")).cast("bigint").alias("repeated_lines"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("id_rows") - F.col("distinct_ids")).cast("bigint").alias("repeated_id_rows"),
        F.col("null_ids").cast("bigint"),
    )


def multi_category_products(raw: DataFrame) -> DataFrame:
    """Products (non-blank ids, exact text) seen under at least two distinct
    non-empty normalised paths, with those paths in code-point order and the
    product's number of sightings.

    Rows are first reduced to (product, path) pairs - at most one per path
    even for a product that fills a third of the feed - so the per-product
    path list is bounded by the catalogue's number of paths."""
    pairs = (
        raw.where(~is_blank(F.col("product_id")))
        .select("product_id", H.normalised_path(F.col("category")).alias("path"))
        .groupBy("product_id", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    real = F.col("path") != F.lit("")
    return (
        pairs.groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.when(real, F.col("path")))).alias("paths"),
            F.sum("n").alias("sightings"),
        )
        .where(F.size("paths") >= 2)
        .select(
            "product_id",
            F.size("paths").cast("int").alias("path_count"),
            "paths",
            F.col("sightings").cast("bigint"),
        )
    )
