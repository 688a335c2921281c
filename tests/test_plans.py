"""Physical plans have the shape wanted at scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfstar import jobs
from shelfstar.operators.dedup import dedup_products

READ_ONLY = [
    "platform_overview", "best_categories", "best_deals", "hidden_gems", "popular_categories",
    "rating_distribution", "discount_vs_rating", "popular_products", "price_segments",
    "high_quality_categories", "kpi_cube", "category_tree_rollup", "best_deals_per_category",
    "price_changes", "snapshot_diff", "current_product_state", "weekly_category_trends",
    "dedup_products", "quality_gate", "check_foreign_keys", "check_keys", "multi_category_products",
    "feed_duplicates_report", "approx_price_quantiles",
]

# Windows over product-level rows must be partitioned by a key.
PRODUCT_LEVEL_WINDOWS = ["price_changes", "current_product_state", "best_deals_per_category"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation_or_cartesian_product(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", PRODUCT_LEVEL_WINDOWS)
def test_product_windows_are_partitioned(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    for line in windows:
        assert _is_partitioned(line), line


def _is_partitioned(window: str) -> bool:
    """Spark prints the window's functions, its partition keys if it has any,
    and its order, each in brackets."""
    lists = re.findall(r"\[(?:[^\[\]]|\[[^\[\]]*\])*\]", window.split("Window ", 1)[1])
    return len(lists) >= 3


def test_a_window_over_all_rows_is_noticed(spark):
    rows = spark.range(5)
    for keys, expected in (([], False), ([F.col("id") % 2], True)):
        order = Window.partitionBy(*keys).orderBy("id")
        plan = _plan(rows.select(F.row_number().over(order)))
        window = next(line for line in plan.split("\n") if "Window [" in line)
        assert _is_partitioned(window) is expected, window


def test_filters_and_columns_reach_the_fact_scan(spark, sf_small):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.best_deals(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scans = [line for line in plan.split("\n") if "FileScan" in line and "wh_snapshot" in line and "rating_count" in line]
    assert scans
    for scan in scans:
        for pushed in (
            "GreaterThanOrEqual(rating,",
            "GreaterThanOrEqual(rating_count,",
            "GreaterThan(discount_percentage,",
            "EqualTo(ingestion_date,",
        ):
            assert pushed in scan, scan
        assert "product_name" not in scan.split("ReadSchema")[1]


def test_dedup_limits_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(dedup_products(jobs.parsed_listings(spark, sf_small)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["best_deals", "hidden_gems", "popular_products"])
def test_top_k_limits_rows_before_the_shuffle(spark, sf_small, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, sf_small))
