"""Quality checks must be seen to fail on damaged input."""

import pytest
from pyspark.sql import functions as F

from shelfstar import jobs
from shelfstar.operators import quality as Q
from shelfstar.operators.cleaning import parse_listings
from tests.rows import listing, listings_df


def counts(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_gate_counts_every_row_and_names_first_failing_rule(spark):
    rows = [
        listing(1),
        listing(2, discounted_price=None),
        listing(2, discounted_price=None),
        listing(3, rating="5.004"),
        listing(4, category=""),
    ]
    parsed = parse_listings(listings_df(spark, rows))
    got = counts(Q.gate_counts(parsed), "rule", "violations")
    assert got == {"price_order": 2, "rating_range": 1, "level_parent": 0, "depth": 0, "path_depth": 1}
    with pytest.raises(Q.QualityError, match="price_order"):
        Q.quality_gate(parsed, fail=True)
    clean = parse_listings(listings_df(spark, [listing(1), listing(2)]))
    assert all(v == 0 for v in counts(Q.quality_gate(clean, fail=True), "rule", "violations").values())


def _category(spark, rows):
    cols = ["category_key", "category_path", "cat_leaf", "cat_depth"] + [f"cat_l{i}" for i in range(1, 8)]
    schema = "category_key int, category_path string, cat_leaf string, cat_depth int, " + ", ".join(
        f"cat_l{i} string" for i in range(1, 8)
    )
    return spark.createDataFrame([r + (None,) * (len(cols) - len(r)) for r in rows], schema)


def test_category_checks_find_gaps_depths_and_paths(spark):
    cat = _category(
        spark,
        [
            (1, "A|B", "B", 2, "A", "B"),
            (2, "A|C", "C", 2, "A", None, "C"),
            (3, "A|D|E", "E", 4, "A", "D", "E"),
            (4, None, None, 0),
            (5, "A||B", "B", 2, "A", "", "B"),
        ],
    )
    assert counts(Q.check_level_parent(cat), "child_level", "violations") == {2: 0, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}
    # An empty string is a filled level, so row 5 holds three levels.
    assert {r.category_key for r in Q.check_depth(cat).collect()} == {3, 5}
    assert {r.category_key for r in Q.check_path_depth(cat).collect()} == {3, 4, 5}


def test_warehouse_constraint_checks_on_damaged_tables(spark, sf_small):
    tables = jobs.warehouse_tables(spark, sf_small)
    prod = tables["wh_product"]
    damaged = dict(tables)
    damaged["wh_product"] = prod.unionByName(prod.limit(3)).unionByName(
        prod.limit(1).withColumn("product_name", F.lit(None).cast("string"))
    )
    damaged["wh_category"] = tables["wh_category"].where(F.col("category_key") > 5)
    keys = {(r.table_name, r.key_columns): r.repeated_values for r in Q.check_keys(damaged).collect()}
    base = {(r.table_name, r.key_columns): r.repeated_values for r in Q.check_keys(tables).collect()}
    assert keys[("wh_product", "product_id")] > base[("wh_product", "product_id")]
    nulls = {(r.table_name, r.column_name): r.nulls for r in Q.check_not_null(damaged).collect()}
    base_nulls = {(r.table_name, r.column_name): r.nulls for r in Q.check_not_null(tables).collect()}
    assert nulls[("wh_product", "product_name")] == base_nulls[("wh_product", "product_name")] + 1
    fk = {(r.child_table, r.child_column): r.orphans for r in Q.check_foreign_keys(damaged).collect()}
    base_fk = {(r.child_table, r.child_column): r.orphans for r in Q.check_foreign_keys(tables).collect()}
    assert fk[("wh_snapshot", "category_key")] > base_fk[("wh_snapshot", "category_key")]
    with pytest.raises(Q.QualityError):
        Q.check_unique_product(damaged["wh_product"], fail=True)


def test_type_bounds_count_code_points(spark):
    schema = "product_id string, product_name string, img_link string, product_link string, cat_leaf string"
    prod = spark.createDataFrame(
        [("Q" * 50, "a", None, None, "ä" * 255), ("Q" * 51, "b", None, None, "ä" * 256)], schema
    )
    tables = {"wh_product": prod}
    for t, s in [
        ("wh_bridge", "product_id string, category_key int"),
        ("wh_snapshot", "product_id string"),
        ("wh_category", "cat_leaf string, " + ", ".join(f"cat_l{i} string" for i in range(1, 8))),
    ]:
        tables[t] = spark.createDataFrame([], s)
    got = {(r.table_name, r.column_name): r.violations for r in Q.check_type_bounds(tables).collect()}
    assert got[("wh_product", "product_id")] == 1
    assert got[("wh_product", "cat_leaf")] == 1
    assert len(got) == 12


def test_row_checks_fail_by_default_and_report_on_request(spark):
    rows = [listing(1), listing(2, discounted_price="₹300", actual_price="₹200"), listing(3, rating="5.5")]
    parsed = parse_listings(listings_df(spark, rows))
    with pytest.raises(Q.QualityError, match="price_order"):
        Q.check_price_order(parsed)
    with pytest.raises(Q.QualityError, match="rating_range"):
        Q.check_rating_range(parsed)
    assert Q.check_price_order(parsed, fail=False).first().violations == 1
    assert Q.check_rating_range(parsed, fail=False).first().violations == 1


def test_warehouse_load_rejects_with_reasons(spark):
    import tempfile

    from shelfstar.plans.warehouse_load import load

    cat = _category(
        spark,
        [
            (1, "A|B", "B", 2, "A", "B"),
            (1, "A|C", "C", 2, "A", "C"),
            (2, "A|D", "D", 2, "A", "D"),
            (2, "A|D", "D", 2, "A", "D"),
            (3, None, None, 0),
            (4, "A|E", "E" * 256, 2, "A", "E"),
        ],
    )
    prod = spark.createDataFrame(
        [("P1", "one", None, None, "B"), ("P2", None, None, None, "D"), ("P" * 51, "long", None, None, "D")],
        "product_id string, product_name string, img_link string, product_link string, cat_leaf string",
    )
    bridge = spark.createDataFrame([("P1", 2), ("P1", 2), ("P1", 1), ("P9", 2)], "product_id string, category_key int")
    from decimal import Decimal
    import datetime as dt

    fact = spark.createDataFrame(
        [("P1", 2, Decimal("1"), Decimal("2"), Decimal("5"), Decimal("4"), 1, dt.date(2026, 10, 25))] * 2
        + [("P1", None, None, None, Decimal("5"), Decimal("4"), 1, dt.date(2026, 10, 25))],
        "product_id string, category_key int, discounted_price decimal(10,2), actual_price decimal(10,2), "
        "discount_percentage decimal(5,2), rating decimal(5,2), rating_count int, ingestion_date date",
    )
    out = tempfile.mkdtemp(prefix="load-")
    report = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_rejected) for r in load(
        {"wh_category": cat, "wh_product": prod, "wh_bridge": bridge, "wh_snapshot": fact}, out
    ).collect()}
    assert report == {
        "dim_category": (6, 1, 4),
        "dim_product": (3, 1, 2),
        "bridge_product_category": (4, 1, 2),
        "fact_product_snapshot": (3, 2, 1),
    }
    from shelfstar.plans.warehouse_load import read_rejected

    reasons = {tuple(r.reasons) for r in read_rejected(spark, f"{out}/dim_category", "dim_category").collect()}
    assert ("duplicate_key:category_key",) in reasons
    assert ("not_null:category_path",) in reasons
    assert ("too_long:cat_leaf",) in reasons
    assert spark.sql("SELECT count(*) AS n FROM dim_category").first().n == 1
    everything_rejected = load(
        {"wh_category": cat.where("category_key = 3"), "wh_product": prod, "wh_bridge": bridge, "wh_snapshot": fact},
        tempfile.mkdtemp(prefix="load-"),
    )
    counts = {r.table_name: r.rows_loaded for r in everything_rejected.collect()}
    assert counts["dim_category"] == 0 and counts["bridge_product_category"] == 0
