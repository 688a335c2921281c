"""Refreshing and renumbering a published warehouse, on small rows made up for the test."""

import datetime as dt

import pytest

from shelfstar import jobs
from shelfstar.sources.schemas import  LISTINGS_SCHEMA
from tests.rows import d, listing, listings_df

OLD, NEW = dt.date(2026, 10, 25), dt.date(2026, 12, 1)


def _fact(product, key, day=OLD):
    return (product, key, d("10.00"), d("20.00"), d("50.00"), d("4.00"), 5, day)


def _loose(schema):
    """The same columns, any of them null."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


@pytest.fixture
def feed(spark):
    return listings_df(spark, [
        listing(1, "Q1", "new name", "A|B"), listing(2, "Q3", category="X|Y"), listing(3, "Q4", category="C | D"),
        listing(4, "Q5", discounted_price="call"), listing(5, "Q1", category="A|B", ingestion_date=OLD),
    ])


def test_loads_into_a_used_folder_keep_the_category_of_old_facts(spark, tmp_path, sf_small):
    """Two feeds, one after the other, through both loads that take a folder."""
    def feed(folder, rows):
        base = tmp_path / folder
        spark.createDataFrame(rows, LISTINGS_SCHEMA).write.parquet(str(base / "listings.parquet"))
        for name in ("wh_category", "wh_product", "wh_bridge", "wh_snapshot"):
            jobs.table(spark, sf_small, name).write.parquet(str(base / f"{name}.parquet"))
        return str(base)

    first = feed("1", [listing(1, "Q2", category="New|Toys", ingestion_date=dt.date(2026, 11, 1))])
    second = feed("2", [listing(1, "Q1", category="New|Books"), listing(2, "Q3", category="New|Toys")])
    for job in (jobs.daily_snapshot_load, jobs.build_fact_snapshot):
        out = str(tmp_path / job.__name__)
        for base in (first, second, second):
            job(spark, base, out).count()
        fact = spark.read.parquet(f"{out}/fact_product_snapshot")
        joined = fact.join(spark.read.parquet(f"{out}/dim_category"), "category_key")
        found = sorted((r["product_id"], r["category_path"]) for r in joined.collect())
        assert found == [("Q1", "New|Books"), ("Q2", "New|Toys"), ("Q3", "New|Toys")]
