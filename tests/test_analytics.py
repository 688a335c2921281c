"""Analytics semantics on small made-up warehouse tables: exact rounding,
band boundaries, null ordering and tie-breaks."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfstar.functions import metrics as X
from shelfstar.operators import analytics as A
from shelfstar.operators.history import snapshot_diff

FACT = (
    "product_id string, category_key int, discounted_price decimal(10,2), actual_price decimal(10,2), "
    "discount_percentage decimal(5,2), rating decimal(5,2), rating_count int, ingestion_date date"
)
CAT = "category_key int, category_path string, cat_leaf string, cat_depth int, " + ", ".join(
    f"cat_l{i} string" for i in range(1, 8)
)
DAY = dt.date(2026, 10, 25)


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def cat(spark, rows):
    return spark.createDataFrame([r + (None,) * (11 - len(r)) for r in rows], CAT)


def test_mean_rounds_once_half_up(spark):
    # 10,000 ratings of 4.10 and 10,001 of 4.09: the exact mean 4.09499975...
    # rounds to 4.09; rounding an intermediate to 6 places would give 4.10.
    df = spark.range(20001).selectExpr(
        "CAST(CASE WHEN id < 10000 THEN 4.10 ELSE 4.09 END AS DECIMAL(5,2)) AS rating"
    )
    (r,) = df.agg(X.exact_mean_double(df.rating).alias("m")).collect()
    assert r.m == 4.09


def test_share_and_score_published_values(spark):
    df = spark.createDataFrame(
        [(D("4.40"), 426973, D("219.00")), (D("4.50"), 8618, D("157.00")), (D("4.0"), 1, D("0"))],
        "rating decimal(5,2), rating_count int, price decimal(10,2)",
    )
    scores = [r.s for r in df.select(X.value_score(df.rating, df.rating_count, df.price).cast("double").alias("s")).collect()]
    assert scores == [8578.4530, 247.0127, None]
    shares = spark.createDataFrame([(i < 3,) for i in range(7)], "hit boolean")
    assert shares.agg(X.share_pct(shares.hit).alias("p")).first().p == 42.86


def test_bands_take_boundaries_and_nulls_upward(spark):
    rows = [
        ("P1", 1, D("500"), D("600"), D("20"), D("4.5"), 10, DAY),
        ("P2", 1, D("2000"), D("2500"), D("50"), D("4.0"), 10, DAY),
        ("P3", 1, D("5000"), D("6000"), None, D("3.0"), 10, DAY),
        ("P4", 1, None, D("100"), D("19.99"), D("2.0"), 10, DAY),
    ]
    f = fact(spark, rows)
    disc = {r.discount_range: r.product_count for r in A.discount_vs_rating(f).collect()}
    assert disc == {"Medium Discount (20-50%)": 1, "High Discount (50%+)": 2, "Low Discount (0-20%)": 1}
    seg = {r.price_segment: r.product_count for r in A.price_segments(f).collect()}
    assert seg == {"Mid-Range (500-2000)": 1, "Premium (2000-5000)": 1, "Luxury (5000+)": 2}


def test_top_k_puts_null_counts_first_and_breaks_ties(spark):
    rows = [
        ("P2", 1, D("10"), D("20"), D("50"), D("4.0"), 100, DAY),
        ("P1", 1, D("10"), D("20"), D("50"), D("4.0"), 100, DAY),
        ("P3", 1, D("10"), D("20"), D("50"), D("4.0"), None, DAY),
    ]
    prod = spark.createDataFrame([("P1", "one"), ("P2", "two"), ("P3", "three")], "product_id string, product_name string")
    got = [r.product_id for r in A.popular_products(fact(spark, rows), prod).collect()]
    assert got == ["P3", "P1", "P2"]


def test_leaf_names_merge_and_keys_on_two_rows_join_twice(spark):
    c = cat(spark, [(1, "A|X", "X", 2, "A", "X"), (2, "B|X", "X", 2, "B", "X"), (3, "C|Y", "Y", 2, "C", "Y"), (3, "C|Y", "Y", 2, "C", "Y")])
    rows = [(f"P{i}", 1 + i % 2, D("10"), D("20"), D("60"), D("4.5"), 200, DAY) for i in range(5)]
    rows.append(("P9", 3, D("10"), D("20"), D("60"), D("4.5"), 200, DAY))
    best = {r.category: r.product_count for r in A.best_categories(fact(spark, rows), c, min_products=1).collect()}
    assert best == {"X": 5, "Y": 2}


def test_rating_distribution_orders_case_insensitively(spark):
    c = cat(spark, [(1, "a|AVR", "AVReceivers", 2), (2, "a|Auto", "AutomobileChargers", 2)])
    rows = [("P1", 1, D("1"), D("2"), D("1"), D("4.5"), 1, DAY), ("P2", 2, D("1"), D("2"), D("1"), D("4.49"), 1, DAY)]
    got = [(r.cat_leaf, r.rating_bucket) for r in A.rating_distribution(fact(spark, rows), c).collect()]
    assert got == [("AutomobileChargers", 4), ("AVReceivers", 5)]


def test_cube_grand_total_equals_overview(spark, sf_small):
    from shelfstar import jobs

    cube = jobs.kpi_cube(spark, sf_small)
    (total,) = cube.where("grouping_id = 7").drop("cat_l1", "price_segment", "rating_bucket", "grouping_id").collect()
    (overview,) = jobs.platform_overview(spark, sf_small).collect()
    assert total.asDict() == overview.asDict()


def test_snapshot_diff_counts_against_previous_date(spark):
    d1, d2, d3 = dt.date(2026, 8, 2), dt.date(2026, 8, 9), dt.date(2026, 8, 16)
    rows = [(p, 1, D("1"), D("1"), D("1"), D("1"), 1, d) for p, d in
            [("A", d1), ("B", d1), ("B", d2), ("C", d2), ("C", d2), ("A", d3)]]
    got = {r.ingestion_date: (r.products, r.added, r.dropped, r.kept) for r in snapshot_diff(fact(spark, rows)).collect()}
    assert got == {d1: (2, 2, 0, 0), d2: (2, 1, 1, 1), d3: (1, 1, 2, 0)}


def test_sketches_stay_within_their_stated_error(spark, sf_mid):
    from shelfstar import jobs

    approx = {r.cat_l1: r for r in jobs.approx_distinct_products(spark, sf_mid).collect()}
    exact = jobs.category_levels(spark, sf_mid).join(jobs.listings(spark, sf_mid).select("feed_row", "product_id"), "feed_row")
    from pyspark.sql import functions as F

    truth = {
        r.cat_l1: r.n
        for r in exact.dropDuplicates(["feed_row"]).groupBy("cat_l1").agg(F.count_distinct("product_id").alias("n")).collect()
    }
    for k, n in truth.items():
        assert abs(approx[k].approx_products - n) <= 0.05 * n

    q = jobs.approx_price_quantiles(spark, sf_mid).collect()
    facts = jobs.latest_facts(spark, sf_mid).join(jobs.table(spark, sf_mid, "wh_category"), "category_key")
    prices = facts.where("discounted_price IS NOT NULL").groupBy("cat_leaf").agg(F.sort_array(F.collect_list("discounted_price")).alias("p"))
    lists = {r.cat_leaf: r.p for r in prices.collect()}
    import math

    for r in q:
        values = lists[r.cat_leaf]
        n = len(values)
        assert r.n == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_k_before_names_falls_back_when_the_cut_is_not_safe(spark):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(400):
        count = None if i % 97 == 0 else rng.choice([5, 10, 10, 10, 20, 30, 1000])
        rows.append((f"P{i:04d}", 1, D("10"), D("20"), D("50"), D("4.0"), count, DAY))
    facts = fact(spark, rows)
    # Products for most ids, missing for the most-reviewed ones, two rows for some.
    names = [(f"P{i:04d}", f"n{i % 7}") for i in range(400) if rows[i][6] != 1000]
    names += [(f"P{i:04d}", "dup") for i in range(0, 400, 50)]
    prod = spark.createDataFrame(names, "product_id string, product_name string")
    full = (
        facts.join(prod, "product_id")
        .select("product_id", "product_name", "rating_count", "rating", "discounted_price")
        .orderBy(F.col("rating_count").desc_nulls_first(), "product_id", "product_name")
        .limit(10)
    )
    got = A.popular_products(facts, prod, k=10).collect()
    assert got == full.collect()
    for k in (1, 3, 25):
        exact = (
            facts.join(prod, "product_id")
            .select("product_id", "product_name", "rating_count", "rating", "discounted_price")
            .orderBy(F.col("rating_count").desc_nulls_first(), "product_id", "product_name")
            .limit(k)
            .collect()
        )
        assert A.popular_products(facts, prod, k=k).collect() == exact


# Every filter is met exactly by one row and missed narrowly by another.
def test_best_deals_limits_order_and_score(spark):
    c = cat(spark, [(1, "A|X", "X", 2)])
    rows = [
        ("P1", 1, D("100"), D("300"), D("50.01"), D("4.00"), 100, DAY),
        ("P2", 1, D("200"), D("600"), D("60"), D("4.50"), 1000, DAY),
        ("P3", 1, D("100"), D("300"), D("60"), D("3.99"), 1000, DAY),
        ("P4", 1, D("100"), D("300"), D("60"), D("4.50"), 99, DAY),
        ("P5", 1, D("100"), D("200"), D("50"), D("4.50"), 1000, DAY),
        ("P6", 1, D("200"), D("700"), D("70"), D("4.00"), 200, DAY),
    ]
    names = spark.createDataFrame([(f"P{i}", f"name {i}") for i in range(1, 7)], "product_id string, product_name string")
    got = [(r.product_id, r.product_name, r.category, r.value_score) for r in A.best_deals(fact(spark, rows), names, c).collect()]
    assert got == [("P2", "name 2", "X", 22.5), ("P1", "name 1", "X", 4.0), ("P6", "name 6", "X", 4.0)]


def test_hidden_gems_limits_order_and_index(spark):
    c = cat(spark, [(1, "A|X", "X", 2)])
    rows = [
        ("P1", 1, D("1000"), D("1200"), D("10"), D("4.50"), 500, DAY),
        ("P2", 1, D("1000.01"), D("1200"), D("10"), D("5.00"), 5000, DAY),
        ("P3", 1, D("500"), D("600"), D("10"), D("4.49"), 5000, DAY),
        ("P4", 1, D("500"), D("600"), D("10"), D("5.00"), 499, DAY),
        ("P5", 1, D("500"), D("600"), D("10"), D("5.00"), 1000, DAY),
    ]
    names = spark.createDataFrame([(f"P{i}", f"name {i}") for i in range(1, 6)], "product_id string, product_name string")
    got = [(r.product_id, r.value_index) for r in A.hidden_gems(fact(spark, rows), names, c).collect()]
    assert got == [("P5", 10.0), ("P1", 2.25)]


def test_category_reports_on_one_small_warehouse(spark):
    c = cat(spark, [(1, "A|X", "X", 2), (2, "A|Y", "Y", 2), (3, "A|B|W", "W", 3), (4, "A|B|Z", "Z", 3), (5, "C|V", "V", 2)])
    ratings = {1: "4.5 4.5 4.0 3.0 4.0", 2: "5 5 5 1 1", 3: "4.5 4.5 4.4 4.4 4.4", 4: "5 5 5 5"}
    f = fact(
        spark,
        [
            (f"P{key}{i}", key, D("10"), D("20"), D("50"), D(rating), 7, DAY)
            for key, own in ratings.items()
            for i, rating in enumerate(own.split())
        ],
    )
    high = A.high_quality_categories(f, c).collect()
    assert [tuple(r) for r in high] == [
        ("Y", 5, 3, 60.0, 3.4, 50.0, 7), ("W", 5, 2, 40.0, 4.44, 50.0, 7), ("X", 5, 2, 40.0, 4.0, 50.0, 7),
    ]
    assert [(r.category, r.avg_rating) for r in A.weak_categories(f, c).collect()] == [("Y", 3.4), ("X", 4.0), ("W", 4.44)]
    reviews = [tuple(r) for r in A.top_categories_by_reviews(f, c, k=3).collect()]
    assert reviews == [("W", 35), ("X", 35), ("Y", 35)]
    assert [tuple(r) for r in A.quality_by_depth(f, c).collect()] == [(2, 10, 3.7, 7), (3, 9, 4.69, 7)]
    assert tuple(A.category_coverage(f, c).first()) == (5, 5, 4, 4)


def test_popular_categories_count_bridge_rows_by_path(spark):
    c = cat(spark, [(1, "A|X", "X", 2), (2, "B|X", "X", 2), (3, "A|B", "B", 2)])
    bridge = spark.createDataFrame(
        [(f"P{i}", key) for i, key in enumerate([1, 1, 1, 2, 2, 3, 3, 9, None])], "product_id string, category_key int"
    )
    assert [tuple(r) for r in A.popular_categories(bridge, c).collect()] == [("A|X", 3), ("A|B", 2), ("B|X", 2)]
