"""Quality rules, the gate, quarantine and warehouse constraint checks.

Row-level listing rules are boolean expressions over `parse_listings` output,
so every rule is evaluated in one pass. Warehouse constraints that Parquet
tables do not enforce (keys, not-null, text widths, references) are jobs that
return violation counts; each has a `fail` switch that raises instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import hierarchy as H
from shelfstar.functions.flags import names_where
from shelfstar.functions.text import is_blank

DISCOUNT_WIDTH_LIMIT = 1000


class QualityError(AssertionError):
    """Raised when a check that must pass finds violations."""


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ---------------------------------------------------------------- listing rules


def quarantine_rules(max_levels: int | None = H.MAX_LEVELS) -> list[tuple[str, Column]]:
    """The star build's rejection rules, in reporting order, as (name,
    condition) over `parse_listings` output. Without `max_levels` no category is
    too deep."""
    sell, lst = F.col("discounted_price_num"), F.col("actual_price_num")
    disc = F.col("discount_num")
    rating = F.col("rating_num")
    n = F.size("segments")
    depth = [("too_deep", n > F.lit(max_levels))] if max_levels else []
    return [
        ("missing_id", is_blank(F.col("product_id"))),
        ("missing_name", is_blank(F.col("product_name"))),
        ("price_parse", F.col("discounted_price_failed") | F.col("actual_price_failed")),
        ("price_missing", F.col("discounted_price").isNull() | F.col("actual_price").isNull()),
        ("price_order", sell.isNotNull() & lst.isNotNull() & (sell > lst)),
        ("rating_range", (rating < 0) | (rating > 5)),
        ("discount_parse", F.col("discount_failed")),
        ("count_parse", F.col("rating_count_failed")),
        ("discount_width", F.abs(disc) >= F.lit(DISCOUNT_WIDTH_LIMIT)),
        ("empty_category", n == 0),
        *depth,
    ]


def broken_rules(rules: Iterable[tuple[str, Column]] | None = None) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    rules = quarantine_rules() if rules is None else rules
    return names_where(rules)


def with_broken(parsed: DataFrame, max_levels: int | None = H.MAX_LEVELS) -> DataFrame:
    return parsed.withColumn("broken", broken_rules(quarantine_rules(max_levels)))


def quarantined(flagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule (raw columns kept).

    A plain filter on `broken` would be pushed beneath the parsing projection
    and re-run every parser inside the predicate. Reading `broken` through a
    task-level expression (the partition id, which the optimizer treats as
    non-deterministic) keeps the predicate above the projection, so each
    row's rules are evaluated once."""
    fenced = flagged.withColumn(
        "broken", F.when(F.spark_partition_id() >= 0, F.col("broken"))
    )
    return fenced.where(F.size("broken") > 0)


def gate_rules() -> list[tuple[str, Column]]:
    """The pre-dedup gate's five rules over `parse_listings` output: price
    order (a missing side fails), rating range, level parent, stored depth and
    path depth. Levels, depth and path are derived from the normalised
    segments, so the middle two hold by construction and the last fails
    exactly for an empty category."""
    sell, lst = F.col("discounted_price_num"), F.col("actual_price_num")
    rating = F.col("rating_num")
    segs = F.col("segments")
    lv = [H.level(segs, k) for k in range(1, H.MAX_LEVELS + 1)]
    level_parent = F.lit(False)
    for k in range(1, H.MAX_LEVELS):
        level_parent = level_parent | (lv[k].isNotNull() & lv[k - 1].isNull())
    depth = H.depth(segs)
    path = F.col("category_path")
    return [
        ("price_order", ~_true(sell <= lst)),
        ("rating_range", ~_true(rating.between(0, 5))),
        ("level_parent", level_parent),
        ("depth", H.filled_level_count(lv) != F.least(depth, F.lit(H.MAX_LEVELS))),
        ("path_depth", ~_true(H.separator_count(path) + 1 == depth)),
    ]


def gate_counts(parsed: DataFrame) -> DataFrame:
    """One aggregate pass: (rule, violations) for every gate rule, in order."""
    rules = gate_rules()
    agg = parsed.agg(*[F.count_if(_true(c)).alias(name) for name, c in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")


def enforce_gate(counts: DataFrame) -> DataFrame:
    """Collect the (small) gate counts and raise, naming the first rule in
    order with violations."""
    rows = counts.collect()
    for row in rows:
        if row["violations"]:
            raise QualityError(f"quality rule {row['rule']} failed: {row['violations']} rows")
    return counts


def quality_gate(parsed: DataFrame, fail: bool = True) -> DataFrame:
    counts = gate_counts(parsed)
    return enforce_gate(counts) if fail else counts


def check_price_order(parsed: DataFrame, fail: bool = True) -> DataFrame:
    sell, lst = F.col("discounted_price_num"), F.col("actual_price_num")
    out = parsed.agg(F.count_if(~_true(sell <= lst)).alias("violations")).select(
        F.lit("price_order").alias("check_name"), "violations"
    )
    return _maybe_fail(out, fail, "violations", "price_order")


def check_rating_range(parsed: DataFrame, fail: bool = True) -> DataFrame:
    rating = F.col("rating_num")
    out = parsed.agg(F.count_if(~_true(rating.between(0, 5))).alias("violations")).select(
        F.lit("rating_range").alias("check_name"), "violations"
    )
    return _maybe_fail(out, fail, "violations", "rating_range")


def _maybe_fail(out: DataFrame, fail: bool, count_col: str, name: str) -> DataFrame:
    if fail:
        total = out.agg(F.sum(count_col)).first()[0] or 0
        if total:
            raise QualityError(f"check {name} failed: {total} violations")
    return out


# ------------------------------------------------------------ warehouse checks


def check_level_parent(category: DataFrame) -> DataFrame:
    """Per child level 2..7, rows with that level set and its parent null."""
    names = H.level_names()
    aggs = [
        F.count_if(F.col(names[k]).isNotNull() & F.col(names[k - 1]).isNull()).alias(f"l{k + 1}")
        for k in range(1, len(names))
    ]
    stack = ", ".join(f"{k + 1}, `l{k + 1}`" for k in range(1, len(names)))
    return category.agg(*aggs).selectExpr(
        f"stack({len(names) - 1}, {stack}) as (child_level, violations)"
    )


def check_depth(category: DataFrame) -> DataFrame:
    """Rows whose stored depth is null or differs from the filled level
    count."""
    count = H.filled_level_count([F.col(n) for n in H.level_names()])
    return category.select(
        "category_key", F.col("cat_depth").alias("stored_depth"), count.alias("level_count")
    ).where(~_true(F.col("stored_depth") == F.col("level_count")))


def check_path_depth(category: DataFrame) -> DataFrame:
    """Rows whose separator count + 1 disagrees with the stored depth (a null
    path or depth fails)."""
    pipes = H.separator_count(F.col("category_path"))
    return category.select(
        "category_key", "category_path", pipes.alias("pipes"), "cat_depth"
    ).where(~_true(F.col("pipes") + 1 == F.col("cat_depth")))


def repeated_keys(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Non-null key values found on two or more rows, with their row counts.
    A partial aggregate per map task collapses hot keys before the shuffle."""
    key = list(key)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_unique_product(product: DataFrame, fail: bool = True) -> DataFrame:
    out = repeated_keys(product, ["product_id"])
    if fail and out.limit(1).count():
        raise QualityError("product_id repeats in the product dimension")
    return out


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated and null values of each declared key. `tables` maps
    wh_category, wh_product and wh_bridge to DataFrames.

    One grouping per key: groups with a null member supply `null_keys`, the
    others `repeated_values`; the partial aggregate collapses hot keys before
    the shuffle."""
    specs = [
        ("wh_category", ["category_key"]),
        ("wh_category", ["category_path"]),
        ("wh_product", ["product_id"]),
        ("wh_bridge", ["product_id", "category_key"]),
    ]
    parts = []
    for table, key in specs:
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        groups = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            groups.agg(
                F.count_if(~any_null & (F.col("_rows") > 1)).alias("repeated_values"),
                F.coalesce(F.sum(F.when(any_null, F.col("_rows"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                "repeated_values",
                "null_keys",
            )
        )
    return _union_all(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each column declared NOT NULL; one aggregate pass per table."""
    specs = {
        "wh_product": ["product_name"],
        "wh_category": ["category_path", "cat_depth"],
        "wh_bridge": ["product_id", "category_key"],
        "wh_snapshot": ["product_id", "category_key", "ingestion_date"],
    }
    parts = []
    for table, cols in specs.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{table}', '{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"stack({len(cols)}, {stack}) as (table_name, column_name, nulls)"))
    return _union_all(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null value matches no parent value. Parents are
    reduced to their distinct keys first, so the anti join never multiplies
    rows and a hot child key is handled by the join's skew splitting."""
    specs = [
        ("wh_bridge", "product_id", "wh_product", "product_id"),
        ("wh_bridge", "category_key", "wh_category", "category_key"),
        ("wh_snapshot", "product_id", "wh_product", "product_id"),
        ("wh_snapshot", "category_key", "wh_category", "category_key"),
    ]
    parts = []
    for child, ccol, parent, pcol in specs:
        keys = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        kids = tables[child].select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
        orphans = kids.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(
            orphans.select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "orphans"
            )
        )
    return _union_all(parts)


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null text values longer than their declared width, in code
    points."""
    specs = [
        ("wh_product", "product_id", 50),
        ("wh_bridge", "product_id", 50),
        ("wh_snapshot", "product_id", 50),
        ("wh_product", "cat_leaf", 255),
        ("wh_category", "cat_leaf", 255),
    ] + [("wh_category", f"cat_l{i}", 255) for i in range(1, 8)]
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, col, width in specs:
        by_table.setdefault(table, []).append((col, width))
    parts = []
    for table, cols in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(F.char_length(F.col(c)) > w).alias(c) for c, w in cols]
        )
        stack = ", ".join(f"'{table}', '{c}', {w}, `{c}`" for c, w in cols)
        parts.append(
            agg.selectExpr(
                f"stack({len(cols)}, {stack}) as (table_name, column_name, max_length, violations)"
            )
        )
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
