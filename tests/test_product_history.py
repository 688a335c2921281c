"""Price periods, cross-selling and benchmarks on small made-up tables."""

import datetime as dt

from shelfstar.operators.analytics import cross_sell_gems, new_product_benchmark
from shelfstar.operators.history import price_history

from tests.rows import d


def _day(n):
    return dt.date(2026, 1, n)


def test_a_period_lasts_until_a_price_changes(spark):
    rows = [
        ("a", _day(1), d("5.00"), None), ("a", _day(2), d("5.00"), None), ("a", _day(2), d("5.00"), None),
        ("a", _day(4), None, None), ("a", _day(5), d("5.00"), None), ("b", _day(4), None, d("1.00")),
    ]
    table = spark.createDataFrame(
        rows, "product_id string, ingestion_date date, discounted_price decimal(10,2), actual_price decimal(10,2)"
    )
    assert sorted(map(tuple, price_history(table).collect()), key=lambda r: (r[0], r[3])) == [
        ("a", d("5.00"), None, _day(1), _day(4)),
        ("a", None, None, _day(4), _day(5)),
        ("a", d("5.00"), None, _day(5), None),
        ("b", None, d("1.00"), _day(4), None),
    ]
    assert price_history(table.limit(0)).count() == 0


FACTS = "product_id string, category_key int, rating decimal(5,2), rating_count int, discounted_price decimal(10,2)"


def test_gems_are_the_best_of_the_category_but_the_product_itself(spark):
    rows = [(p, 1, d("4.50"), n, d("1000.00")) for p, n in zip("abcde", (500, 900, 900, 600, 499))]
    facts = spark.createDataFrame(rows + rows[:1] + [("z", 2, d("5.00"), 900, d("0.00")), ("n", None, d("5.00"), 900, d("1.00"))], FACTS)
    category = spark.createDataFrame([(1, "Home"), (1, "Home"), (2, "Toys")], "category_key int, cat_l1 string")
    found = {}
    for r in sorted(cross_sell_gems(facts, category).collect(), key=lambda r: r["gem_rank"]):
        found[r["product_id"]] = found.get(r["product_id"], "") + r["gem_id"]
    assert found == {"a": "bcd", "b": "cda", "c": "bda", "d": "bca", "e": "bcd"}


def test_new_products_meet_the_rounded_mean_of_large_leaves(spark):
    facts = spark.createDataFrame(
        [("a", 1, d(r), 1, d("1.00")) for r in ("4.00", "4.00", "4.00", "4.00", "4.03")] + [("b", 2, d("1.00"), 1, d("1.00"))], FACTS
    )
    category = spark.createDataFrame([(1, "Lamps"), (2, "Rugs")], "category_key int, cat_leaf string")
    rows = spark.createDataFrame(
        [("a", "Lamps", d("5.00")), ("x", "Lamps", d("4.01")), ("y", "Lamps", d("4.00")), ("z", "Rugs", d("5.00"))],
        "product_id string, cat_leaf string, rating decimal(5,2)",
    )
    found = new_product_benchmark(rows, facts.select("product_id"), facts, category).collect()
    assert {r["product_id"]: (r["benchmark_rating"], r["meets_benchmark"]) for r in found} == {
        "x": (d("4.01"), True), "y": (d("4.01"), False), "z": (None, None),
    }
