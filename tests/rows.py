"""Builders for small listing and warehouse tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfstar.sources.listings import null_tokens
from shelfstar.sources.schemas import LISTINGS_SCHEMA

DAY = dt.date(2026, 12, 1)
SCRAPED = dt.datetime(2026, 11, 30, 12, 0, 0)


def listing(
    feed_row: int,
    product_id: str | None = "Q000000001",
    product_name: str | None = "Name",
    category: str | None = "A|B",
    discounted_price: str | None = "₹100",
    actual_price: str | None = "₹200",
    discount_percentage: str | None = "50%",
    rating: str | None = "4.0",
    rating_count: str | None = "10",
    ingestion_date: dt.date = DAY,
    scraped_at: dt.datetime = SCRAPED,
    about_product: str | None = "about",
) -> tuple:
    return (
        product_id,
        product_name,
        category,
        discounted_price,
        actual_price,
        discount_percentage,
        rating,
        rating_count,
        about_product,
        "https://img.example/i.jpg",
        f"https://shop.example/p/{feed_row}",
        ingestion_date,
        scraped_at,
        feed_row,
    )


def listings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return null_tokens(spark.createDataFrame(rows, LISTINGS_SCHEMA))


def d(x: str) -> Decimal:
    return Decimal(x)
