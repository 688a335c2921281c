"""Merchandising analytics over the warehouse star.

Inputs are the fact rows of one snapshot (`facts`), the category dimension and
the product dimension. Joins are inner equi-joins; a dimension key that
appears twice joins twice, as in the warehouse database. The category
dimension is small and broadcast by Spark's size-checked planner; the product
dimension grows with the catalogue and is joined only after the fact rows are
filtered and projected.

Means and shares are exact and rounded half up to 2 places (see
`shelfstar.functions.metrics`); sorts use the rounded values; descending sorts
put nulls first and ascending sorts put them last, and every top-k has a
deterministic tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions import metrics as X
from shelfstar.functions.hierarchy import MAX_LEVELS, SEPARATOR, level_names


def with_category(facts: DataFrame, category: DataFrame) -> DataFrame:
    return facts.join(category, "category_key", "inner")


def with_product(facts: DataFrame, product: DataFrame) -> DataFrame:
    return facts.join(product.select("product_id", "product_name"), "product_id", "inner")


# A sort field: (column, descending, nulls first).
SortField = tuple[str, bool, bool]


def _order(spec: list[SortField]) -> list[Column]:
    out = []
    for name, desc, nulls_first in spec:
        c = F.col(name)
        if desc:
            out.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
    return out


def top_k_named(
    rows: DataFrame,
    product: DataFrame,
    key: list[SortField],
    refine: list[SortField],
    k: int,
    columns: list[str],
) -> DataFrame:
    """Top `k` of `rows` joined to product names, ordered by `key` (columns
    of `rows`) and then `refine`.

    Every row with a product yields at least one joined row, so the answer lies
    among the rows ranked up to `k` by `key`, ties included; only these take
    part in the join with the wide product names. Spark keeps the best ranks of
    each task before it brings them together."""
    order = _order(key)
    named = rows.join(product.select("product_id"), "product_id", "left_semi")
    # A constant partition lets the per-task limit apply; what meets there is
    # k rows and their ties from each task.
    ranked = named.withColumn("_rank", F.rank().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    best = ranked.where(F.col("_rank") <= k).drop("_rank")
    return with_product(best, product).select(*columns).orderBy(*_order(key + refine)).limit(k)


def _mean(name: str, integral: bool = False) -> Column:
    return X.exact_mean_double(F.col(name), 2, integral)


def platform_measures() -> list[Column]:
    """The nine catalogue indicators, over whatever rows are aggregated."""
    return [
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("cat_leaf").alias("total_categories"),
        _mean("rating").alias("platform_avg_rating"),
        _mean("discount_percentage").alias("platform_avg_discount"),
        F.sum("rating_count").cast("bigint").alias("total_reviews"),
        _mean("discounted_price").alias("avg_selling_price"),
        X.share_pct(F.col("rating") >= X.threshold(4.0)).alias("pct_high_rated"),
        X.share_pct(F.col("discount_percentage") > X.threshold(50)).alias("pct_high_discount"),
        X.share_pct(F.col("rating_count") > X.threshold(1000)).alias("pct_popular"),
    ]


PLATFORM_COLUMNS = [
    "total_products",
    "total_categories",
    "platform_avg_rating",
    "platform_avg_discount",
    "total_reviews",
    "avg_selling_price",
    "pct_high_rated",
    "pct_high_discount",
    "pct_popular",
]


def platform_overview(facts: DataFrame, category: DataFrame) -> DataFrame:
    return with_category(facts, category).agg(*platform_measures())


def kpi_by_main_category(facts: DataFrame, category: DataFrame) -> DataFrame:
    return with_category(facts, category).groupBy("cat_l1").agg(*platform_measures())


def _leaf_summary(facts: DataFrame, category: DataFrame, min_products: int) -> DataFrame:
    return (
        with_category(facts, category)
        .groupBy(F.col("cat_leaf").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            _mean("rating").alias("avg_rating"),
            _mean("discount_percentage").alias("avg_discount"),
            F.sum("rating_count").cast("bigint").alias("total_reviews"),
            _mean("actual_price").alias("avg_actual_price"),
            _mean("discounted_price").alias("avg_discounted_price"),
        )
        .where(F.col("product_count") >= min_products)
    )


def best_categories(
    facts: DataFrame, category: DataFrame, min_products: int = 5, k: int = 10
) -> DataFrame:
    """Best-rated leaf names with at least `min_products` rows; paths that
    share a leaf name merge."""
    return (
        _leaf_summary(facts, category, min_products)
        .orderBy(
            F.col("avg_rating").desc_nulls_first(),
            F.col("total_reviews").desc_nulls_first(),
            F.col("category").asc_nulls_last(),
        )
        .limit(k)
    )


def weak_categories(
    facts: DataFrame, category: DataFrame, min_products: int = 5, k: int = 10
) -> DataFrame:
    """Worst-rated leaf names with at least `min_products` rows."""
    return (
        _leaf_summary(facts, category, min_products)
        .orderBy(
            F.col("avg_rating").asc_nulls_last(),
            F.col("total_reviews").desc_nulls_first(),
            F.col("category").asc_nulls_last(),
        )
        .limit(k)
    )


def _scored(df: DataFrame, name: str) -> DataFrame:
    score = X.value_score(F.col("rating"), F.col("rating_count"), F.col("discounted_price"))
    return df.withColumn(name, score.cast("double"))


def best_deals(
    facts: DataFrame,
    product: DataFrame,
    category: DataFrame,
    min_rating: float = 4.0,
    min_reviews: int = 100,
    min_discount: float = 50,
    k: int = 15,
) -> DataFrame:
    """Well-rated, heavily discounted products by value score (rating x
    reviews / price). The filters reach the fact scan before any join."""
    picked = facts.where(
        (F.col("rating") >= X.threshold(min_rating))
        & (F.col("rating_count") >= X.threshold(min_reviews))
        & (F.col("discount_percentage") > X.threshold(min_discount))
    )
    scored = _scored(with_category(picked, category), "value_score").withColumnRenamed("cat_leaf", "category")
    return top_k_named(
        scored,
        product,
        key=[("value_score", True, True), ("product_id", False, False)],
        refine=[("product_name", False, False), ("category", False, False)],
        k=k,
        columns=[
            "product_id",
            "product_name",
            "category",
            "discounted_price",
            "actual_price",
            "discount_percentage",
            "rating",
            "rating_count",
            "value_score",
        ],
    )


def hidden_gems(
    facts: DataFrame,
    product: DataFrame,
    category: DataFrame,
    min_rating: float = 4.5,
    min_reviews: int = 500,
    max_price: float = 1000,
    k: int = 15,
) -> DataFrame:
    """Cheap, excellent, well-reviewed products by value index."""
    picked = facts.where(
        (F.col("rating") >= X.threshold(min_rating))
        & (F.col("rating_count") >= X.threshold(min_reviews))
        & (F.col("discounted_price") <= X.threshold(max_price))
    )
    scored = _scored(with_category(picked, category), "value_index").withColumnRenamed("cat_leaf", "category")
    return top_k_named(
        scored,
        product,
        key=[("value_index", True, True), ("product_id", False, False)],
        refine=[("product_name", False, False), ("category", False, False)],
        k=k,
        columns=[
            "product_id",
            "product_name",
            "category",
            "rating",
            "rating_count",
            "discounted_price",
            "discount_percentage",
            "value_index",
        ],
    )


def cross_sell_gems(
    facts: DataFrame,
    category: DataFrame,
    min_rating: float = 4.5,
    min_reviews: int = 500,
    max_price: float = 1000,
    k: int = 3,
) -> DataFrame:
    """For every product the `k` best hidden gems of its main category, other
    than itself, by value index.

    Only the k + 1 best gems of each main category can be an answer. They are
    gathered into one short list per category, so each product meets one row
    and never its whole category."""
    main = category.select("category_key", F.col("cat_l1").alias("main_category"))
    columns = ["product_id", "category_key", "rating", "rating_count", "discounted_price"]
    products = facts.select(*columns).distinct().join(main.where("main_category IS NOT NULL").distinct(), "category_key")
    gems = _scored(
        products.where(
            (F.col("rating") >= X.threshold(min_rating))
            & (F.col("rating_count") >= X.threshold(min_reviews))
            & (F.col("discounted_price") <= X.threshold(max_price))
        ),
        "value_index",
    )
    order = Window.partitionBy("main_category").orderBy(F.col("value_index").desc_nulls_last(), "product_id")
    best = (
        gems.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("main_category")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.col("product_id").alias("gem_id"), "value_index"))).alias("gems"))
    )
    others = F.filter("gems", lambda gem: ~gem["gem_id"].eqNullSafe(F.col("product_id")))
    return (
        products.select("product_id", "main_category")
        .join(best, "main_category")
        .select("product_id", "main_category", F.posexplode(F.slice(others, 1, k)).alias("place", "gem"))
        .select(
            "product_id", "main_category", (F.col("place") + 1).alias("gem_rank"), "gem.gem_id", "gem.value_index"
        )
    )


def new_product_benchmark(
    rows: DataFrame, product: DataFrame, facts: DataFrame, category: DataFrame, min_products: int = 5
) -> DataFrame:
    """Product rows of a new star that the warehouse does not know yet, against
    the mean rating of their leaf category there. A leaf with fewer than
    `min_products` rows sets no benchmark; its products stay, with nulls."""
    benchmark = (
        with_category(facts, category)
        .groupBy(F.col("cat_leaf").alias("category"))
        .agg(F.count(F.lit(1)).alias("_rows"), X.exact_mean(F.col("rating")).cast("decimal(5,2)").alias("benchmark_rating"))
        .where(F.col("_rows") >= min_products)
        .drop("_rows")
    )
    new = rows.join(product.select("product_id"), "product_id", "left_anti")
    return (
        new.select("product_id", F.col("cat_leaf").alias("category"), "rating")
        .join(benchmark, "category", "left")
        .select(
            "product_id", "category", "rating", "benchmark_rating",
            (F.col("rating") >= F.col("benchmark_rating")).alias("meets_benchmark"),
        )
    )


def popular_categories(bridge: DataFrame, category: DataFrame, k: int = 10) -> DataFrame:
    """Paths holding the most products according to the bridge."""
    return (
        bridge.select("category_key")
        .join(category.select("category_key", "category_path"), "category_key", "inner")
        .groupBy("category_path")
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc_nulls_first(), F.col("category_path").asc_nulls_last())
        .limit(k)
    )


def rating_distribution(facts: DataFrame, category: DataFrame, k: int = 20) -> DataFrame:
    """Rows per leaf and whole-star bucket, in case-insensitive leaf order
    (case breaks ties only between otherwise equal names)."""
    return (
        with_category(facts, category)
        .groupBy("cat_leaf", X.round_whole(F.col("rating")).alias("rating_bucket"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(
            F.lower("cat_leaf").asc_nulls_last(),
            F.col("cat_leaf").asc_nulls_last(),
            F.col("rating_bucket").asc_nulls_last(),
        )
        .limit(k)
    )


def discount_vs_rating(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(X.discount_band(F.col("discount_percentage")).alias("discount_range"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            _mean("rating").alias("average_rating"),
            _mean("rating_count", integral=True).alias("avg_reviews"),
            _mean("discounted_price").alias("avg_final_price"),
        )
        .orderBy(F.col("average_rating").desc_nulls_first(), F.col("discount_range").asc_nulls_last())
    )


def popular_products(facts: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """Most-reviewed products; a missing count sorts first, as the warehouse
    database does."""
    return top_k_named(
        facts,
        product,
        key=[("rating_count", True, True), ("product_id", False, False)],
        refine=[("product_name", False, False)],
        k=k,
        columns=["product_id", "product_name", "rating_count", "rating", "discounted_price"],
    )


def price_segments(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(X.price_segment(F.col("discounted_price")).alias("price_segment"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            _mean("rating").alias("avg_rating"),
            _mean("discount_percentage").alias("avg_discount"),
            _mean("rating_count", integral=True).alias("avg_reviews"),
        )
        .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("price_segment").asc_nulls_last())
    )


def rating_by_price_segment(facts: DataFrame) -> DataFrame:
    return price_segments(facts).select("price_segment", "avg_rating")


def high_quality_categories(
    facts: DataFrame,
    category: DataFrame,
    min_products: int = 5,
    excellent: float = 4.5,
    k: int = 10,
) -> DataFrame:
    """Leaf names by share of excellent ratings."""
    return (
        with_category(facts, category)
        .groupBy(F.col("cat_leaf").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("total_products"),
            F.count_if(F.col("rating") >= X.threshold(excellent)).alias("high_rated_products"),
            _mean("rating").alias("avg_rating"),
            _mean("discount_percentage").alias("avg_discount"),
            _mean("rating_count", integral=True).alias("avg_reviews"),
        )
        .where(F.col("total_products") >= min_products)
        .withColumn(
            "pct_high_rated", X.ratio_pct(F.col("high_rated_products"), F.col("total_products"))
        )
        .select(
            "category",
            "total_products",
            "high_rated_products",
            "pct_high_rated",
            "avg_rating",
            "avg_discount",
            "avg_reviews",
        )
        .orderBy(
            F.col("pct_high_rated").desc_nulls_first(),
            F.col("avg_rating").desc_nulls_first(),
            F.col("category").asc_nulls_last(),
        )
        .limit(k)
    )


def rating_histogram(facts: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per rating bin [start, start + width); null ratings left out."""
    w = F.lit(str(width)).cast("decimal(5,2)")
    start = (F.floor(F.col("rating") / w) * w).cast("decimal(5,2)")
    return (
        facts.where(F.col("rating").isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy("bin_start")
    )


def top_categories_by_reviews(facts: DataFrame, category: DataFrame, k: int = 10) -> DataFrame:
    return (
        with_category(facts, category)
        .groupBy(F.col("cat_leaf").alias("category"))
        .agg(F.sum("rating_count").cast("bigint").alias("total_reviews"))
        .orderBy(F.col("total_reviews").desc_nulls_first(), F.col("category").asc_nulls_last())
        .limit(k)
    )


def quality_by_depth(facts: DataFrame, category: DataFrame) -> DataFrame:
    return (
        with_category(facts, category)
        .groupBy("cat_depth")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            _mean("rating").alias("avg_rating"),
            _mean("rating_count", integral=True).alias("avg_reviews"),
        )
        .orderBy(F.col("cat_depth").asc_nulls_last())
    )


def category_coverage(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct paths and leaf names in the dimension, and among rows whose
    key is used by the snapshot."""
    active_keys = facts.select("category_key").where(F.col("category_key").isNotNull()).distinct()
    flagged = category.join(
        active_keys.withColumn("_active", F.lit(True)), "category_key", "left"
    )
    active = F.col("_active").isNotNull()
    return flagged.agg(
        F.count_distinct("category_path").alias("paths"),
        F.count_distinct("cat_leaf").alias("leaves"),
        F.count_distinct(F.when(active, F.col("category_path"))).alias("active_paths"),
        F.count_distinct(F.when(active, F.col("cat_leaf"))).alias("active_leaves"),
    )


def kpi_cube(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Platform indicators for every combination of main category, price
    segment and rating bucket, with all subtotals.

    The fact rows are first reduced to one row per (slicers, leaf) cell with
    additive partial measures; the cube then runs over that small table, and
    the distinct leaf count stays exact because each leaf is one row per
    cell."""
    cells = (
        with_category(facts, category)
        .select(
            "cat_l1",
            X.price_segment(F.col("discounted_price")).alias("price_segment"),
            X.round_whole(F.col("rating")).alias("rating_bucket"),
            "cat_leaf",
            "rating",
            "discount_percentage",
            "discounted_price",
            "rating_count",
        )
        .groupBy("cat_l1", "price_segment", "rating_bucket", "cat_leaf")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.sum("discount_percentage").alias("discount_sum"),
            F.count("discount_percentage").alias("discount_n"),
            F.sum("discounted_price").alias("price_sum"),
            F.count("discounted_price").alias("price_n"),
            F.sum("rating_count").alias("reviews"),
            F.count_if(F.col("rating") >= X.threshold(4.0)).alias("high_rated"),
            F.count_if(F.col("discount_percentage") > X.threshold(50)).alias("high_discount"),
            F.count_if(F.col("rating_count") > X.threshold(1000)).alias("popular"),
        )
    )

    def mean(total: str, count: str) -> Column:
        q = F.try_divide(F.sum(total), F.sum(count).cast("decimal(20,0)"))
        return F.round(q, 2).cast("double")

    rows = F.sum("n")
    return (
        cells.cube("cat_l1", "price_segment", "rating_bucket")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            rows.alias("total_products"),
            F.count_distinct("cat_leaf").alias("total_categories"),
            mean("rating_sum", "rating_n").alias("platform_avg_rating"),
            mean("discount_sum", "discount_n").alias("platform_avg_discount"),
            F.sum("reviews").cast("bigint").alias("total_reviews"),
            mean("price_sum", "price_n").alias("avg_selling_price"),
            X.ratio_pct(F.sum("high_rated"), rows).alias("pct_high_rated"),
            X.ratio_pct(F.sum("high_discount"), rows).alias("pct_high_discount"),
            X.ratio_pct(F.sum("popular"), rows).alias("pct_popular"),
        )
        .select("cat_l1", "price_segment", "rating_bucket", "grouping_id", *PLATFORM_COLUMNS)
    )


def best_deals_per_category(
    facts: DataFrame,
    category: DataFrame,
    per_category: int = 3,
    min_rating: float = 4.0,
    min_reviews: int = 100,
    min_discount: float = 50,
) -> DataFrame:
    """The best `per_category` deals in every leaf category. `row_number() <=
    k` is planned with a partial per-task limit before the shuffle, so a
    large leaf never moves whole."""
    picked = facts.where(
        (F.col("rating") >= X.threshold(min_rating))
        & (F.col("rating_count") >= X.threshold(min_reviews))
        & (F.col("discount_percentage") > X.threshold(min_discount))
    )
    scored = _scored(with_category(picked, category), "value_score")
    w = Window.partitionBy("cat_leaf").orderBy(
        F.col("value_score").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        scored.withColumn("deal_rank", F.row_number().over(w))
        .where(F.col("deal_rank") <= per_category)
        .select(
            F.col("cat_leaf").alias("category"),
            F.col("deal_rank").cast("int").alias("deal_rank"),
            "product_id",
            "rating",
            "rating_count",
            "discounted_price",
            "discount_percentage",
            "value_score",
        )
    )


def category_tree_rollup(facts: DataFrame, category: DataFrame) -> DataFrame:
    """Products and fact rows under every node (level prefix) of the
    hierarchy. Each joined row contributes one row per node on its path; the
    distinct product count is planned as a two-phase aggregate, so a large
    root node is counted in parallel."""
    names = level_names(MAX_LEVELS)
    nodes = []
    for k in range(1, MAX_LEVELS + 1):
        cols = [F.col(n) for n in names[:k]]
        complete = F.lit(True)
        for c in cols:
            complete = complete & c.isNotNull()
        nodes.append(
            F.when(
                complete,
                F.struct(F.concat_ws(SEPARATOR, *cols).alias("node_path"), F.lit(k).alias("node_depth")),
            )
        )
    exploded = (
        with_category(facts, category)
        .select("product_id", F.explode(F.array(*nodes)).alias("node"))
        .where(F.col("node").isNotNull())
    )
    return (
        exploded.groupBy(
            F.col("node.node_path").alias("node_path"), F.col("node.node_depth").alias("node_depth")
        )
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
        .select("node_path", F.col("node_depth").cast("int"), "products", "fact_rows")
    )


def approx_price_quantiles(
    facts: DataFrame, category: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile selling price per leaf from a mergeable
    quantile sketch; rank error is at most n / accuracy."""
    q = F.percentile_approx("discounted_price", [0.5, 0.9], accuracy)
    return (
        with_category(facts, category)
        .where(F.col("discounted_price").isNotNull())
        .groupBy("cat_leaf")
        .agg(F.count("discounted_price").alias("n"), q.alias("_q"))
        .select(
            "cat_leaf",
            "n",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        )
    )
