"""Warehouse tables as delivered: category and product dimensions, the
product-to-category bridge and the weekly fact snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_TABLES = ("wh_category", "wh_product", "wh_bridge", "wh_snapshot")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_date(df: DataFrame, column: str = "ingestion_date") -> dt.date | None:
    """The largest value of a date column, as one driver-side scalar. Using it
    as a literal filter lets Spark prune partitions and Parquet row groups."""
    return df.agg(F.max(column)).first()[0]


def latest_snapshot(snapshot: DataFrame, column: str = "ingestion_date") -> DataFrame:
    """Fact rows of the table's latest snapshot date, repeated rows kept.

    The latest date is a scalar subquery inside the same plan: nothing runs
    until the query does, Spark evaluates the subquery first and the
    resulting equality reaches the Parquet scan (and prunes date partitions
    of a partitioned fact)."""
    newest = snapshot.agg(F.max(column)).scalar()
    return snapshot.where(F.col(column) == newest)
