"""Star build: quarantine, dedup, keys and the written tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfstar.operators.quality import QualityError


def test_dedup_is_idempotent_and_partition_independent(spark, sf_small):
    from shelfstar import jobs

    a = jobs.dedup_products(spark, sf_small)
    raw = jobs.listings(spark, sf_small).repartition(7, "feed_row").orderBy(F.rand(3))
    from shelfstar.operators.cleaning import parse_listings
    from shelfstar.operators.dedup import dedup_products

    b = dedup_products(parse_listings(raw))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("product_id").count().where("count > 1").count() == 0


def test_star_counts_agree(spark, sf_small):
    from shelfstar import jobs

    (r,) = jobs.star_reconcile(spark, sf_small).collect()
    assert r.products == r.bridge_rows == r.fact_rows
    assert r.min_key == 1 and r.max_key == r.categories
