"""Runnable jobs: one function per query, each taking a SparkSession and the
folder holding the input tables (`listings.parquet`, `wh_category.parquet`,
`wh_product.parquet`, `wh_bridge.parquet`, `wh_snapshot.parquet`) and
returning a DataFrame.

Jobs that must write (the star build, loads, exports, streams) write under a
fresh run folder in the session's checkpoint directory and return what they
wrote or a report of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions import hierarchy as H
from shelfstar.operators import analytics as A
from shelfstar.operators import cleaning as C
from shelfstar.operators import quality as Q
from shelfstar.operators.dedup import assert_unique, dedup_products as _dedup_products
from shelfstar.plans import refresh as R
from shelfstar.plans import star as S
from shelfstar.sources.listings import read_listings
from shelfstar.sources.published import Warehouse
from shelfstar.sources.storage import materialize, path_exists, run_folder
from shelfstar.sources.warehouse import latest_snapshot, read_table


def _path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed with its declared schema and missing-value tokens nulled."""
    return read_listings(spark, _path(base_dir, "listings"))


def parsed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed with every parsed field added."""
    return C.parse_listings(listings(spark, base_dir))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table by name."""
    return read_table(spark, _path(base_dir, name))


def warehouse_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four warehouse tables by name."""
    return {n: table(spark, base_dir, n) for n in ("wh_category", "wh_product", "wh_bridge", "wh_snapshot")}


def latest_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse fact rows of the latest snapshot date."""
    return latest_snapshot(table(spark, base_dir, "wh_snapshot"))


# ------------------------------------------------------------------ raw feed


def raw_listing_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with its declared schema and missing-value tokens nulled."""
    return listings(spark, base_dir)


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selling and list prices parsed into exact decimals, with a parse-failure flag."""
    return C.clean_prices(parsed_listings(spark, base_dir))


def clean_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount percentage parsed on the 0-100 scale, with a parse-failure flag."""
    return C.clean_discount(parsed_listings(spark, base_dir))


def clean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating parsed exactly; junk or missing ratings become 0."""
    return C.clean_rating(parsed_listings(spark, base_dir))


def clean_rating_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of ratings parsed; missing or empty counts become 0."""
    return C.clean_rating_count(parsed_listings(spark, base_dir))


def drop_missing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that have both a product id and a product name."""
    return C.drop_missing_ids(listings(spark, base_dir)).drop("about_product").select(
        "feed_row",
        "product_id",
        "product_name",
        "category",
        "discounted_price",
        "actual_price",
        "discount_percentage",
        "rating",
        "rating_count",
        "img_link",
        "product_link",
        "ingestion_date",
        "scraped_at",
    )


def repair_numerics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impossible prices, discounts and ratings corrected, with the repaired fields listed."""
    return C.repair_numerics(parsed_listings(spark, base_dir))


# ------------------------------------------------------------------ hierarchy


def _segments(spark: SparkSession, base_dir: str) -> DataFrame:
    path = H.normalised_path(F.col("category"))
    return (
        listings(spark, base_dir)
        .select("feed_row", path.alias("path"))
        .withColumn("segs", H.path_segments(F.col("path")))
    )


def category_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's category split into clean, ordered segments."""
    return _segments(spark, base_dir).select("feed_row", F.col("segs").alias("segments"))


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's first seven category levels, null-padded, and a too-deep flag."""
    segs = F.col("segs")
    return _segments(spark, base_dir).select(
        "feed_row", *H.levels(segs), H.too_deep(segs).alias("too_deep")
    )


def category_leaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's leaf category (last segment)."""
    return _segments(spark, base_dir).select("feed_row", H.leaf(F.col("segs")).alias("cat_leaf"))


def category_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's number of category levels."""
    return _segments(spark, base_dir).select(
        "feed_row", H.depth(F.col("segs")).cast("int").alias("cat_depth")
    )


def category_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's normalised category path with leaf and depth."""
    segs = F.col("segs")
    return _segments(spark, base_dir).select(
        "feed_row",
        F.col("path").alias("category_path"),
        H.leaf(segs).alias("cat_leaf"),
        H.depth(segs).cast("int").alias("cat_depth"),
    )


def category_path_repeat_leaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path and depth as the published warehouse stored them, leaf counted twice."""
    segs = F.col("segs")
    return _segments(spark, base_dir).select(
        "feed_row",
        H.path_repeat_leaf(segs).alias("category_path"),
        H.depth_repeat_leaf(segs).cast("int").alias("cat_depth"),
    )


# ------------------------------------------------------------- quality checks


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate counts, reported without stopping (see `Q.quality_gate` to
    enforce)."""
    return Q.quality_gate(parsed_listings(spark, base_dir), fail=False)


def quarantine_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected rows with all raw columns and the rules they broke,
    and return their identifying columns."""
    out = run_folder(spark, "quarantine")
    S.quarantine_table(read_listings(spark, _path(base_dir, "listings"), keep_original=True)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("feed_row", "product_id", "ingestion_date", "broken")


def check_price_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count, reported without stopping the run."""
    return Q.check_price_order(parsed_listings(spark, base_dir), fail=False)


def check_rating_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count, reported without stopping the run."""
    return Q.check_rating_range(parsed_listings(spark, base_dir), fail=False)


def check_level_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category rows with a level set but its parent missing, per child level."""
    return Q.check_level_parent(table(spark, base_dir, "wh_category"))


def check_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category rows whose stored depth differs from the filled level count."""
    return Q.check_depth(table(spark, base_dir, "wh_category"))


def check_path_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category rows whose separator count + 1 disagrees with the stored depth."""
    return Q.check_path_depth(table(spark, base_dir, "wh_category"))


def check_unique_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated ids, reported without stopping the run."""
    return Q.check_unique_product(table(spark, base_dir, "wh_product"), fail=False)


def check_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and null values of each declared warehouse key."""
    return Q.check_keys(warehouse_tables(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in each warehouse column declared NOT NULL."""
    return Q.check_not_null(warehouse_tables(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bridge and fact rows referencing a missing product or category."""
    return Q.check_foreign_keys(warehouse_tables(spark, base_dir))


def check_type_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse text values longer than their declared width."""
    return Q.check_type_bounds(warehouse_tables(spark, base_dir))


# ------------------------------------------------------------ dedup and star


def dedup_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product id, checked: the run fails if an id remains
    twice."""
    best = materialize(_dedup_products(parsed_listings(spark, base_dir)), run_folder(spark, "dedup"))
    return assert_unique(best)


def _star(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> S.Star:
    raw = read_listings(spark, _path(base_dir, "listings"), keep_original=True)
    return S.build_star(raw, on_error="quarantine", warehouse=warehouse)


def star_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star from the feed, write it to `out_dir` (a new folder by
    default; an existing warehouse is extended), rejects set aside, and return
    its product rows."""
    out = out_dir or run_folder(spark, "star")
    star = _star(spark, base_dir, out)
    S.write_star(star, out)
    return star.rows


def category_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense category keys in order of the smallest product id on each path."""
    return _star(spark, base_dir).keys


def build_dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category dimension of a star built from the feed."""
    return _star(spark, base_dir).dim_category


def build_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension of a star built from the feed."""
    return _star(spark, base_dir).dim_product


def build_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deduplicated product's category key."""
    return _star(spark, base_dir).bridge


def build_fact_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated fact snapshot to its partition in `out_dir` (a new folder
    by default), leaving other dates as they are, and return what was written.
    Categories that the warehouse there lacks are added to it first."""
    out = out_dir or run_folder(spark, "fact-snapshot")
    star = _star(spark, base_dir, out)
    S.add_categories(star.dim_category, f"{out}/dim_category")
    return S.write_fact(star, out)


# ------------------------------------------------------------------ analytics


def _cat(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "wh_category")


def _prod(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "wh_product")


def platform_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue-wide indicators of the latest warehouse snapshot."""
    return A.platform_overview(latest_facts(spark, base_dir), _cat(spark, base_dir))


def best_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-rated leaf categories with at least five products."""
    return A.best_categories(latest_facts(spark, base_dir), _cat(spark, base_dir))


def weak_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst-rated leaf categories with at least five products."""
    return A.weak_categories(latest_facts(spark, base_dir), _cat(spark, base_dir))


def best_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top well-rated, heavily discounted products by value score."""
    return A.best_deals(latest_facts(spark, base_dir), _prod(spark, base_dir), _cat(spark, base_dir))


def hidden_gems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top cheap, excellent, well-reviewed products by value index."""
    return A.hidden_gems(latest_facts(spark, base_dir), _prod(spark, base_dir), _cat(spark, base_dir))


def cross_sell_gems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three hidden gems to show beside each product of the latest snapshot."""
    return A.cross_sell_gems(latest_facts(spark, base_dir), _cat(spark, base_dir))


def new_product_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that are new in the feed, held against the ratings of their leaf
    category in the warehouse."""
    return A.new_product_benchmark(
        _star(spark, base_dir).rows, _prod(spark, base_dir), latest_facts(spark, base_dir), _cat(spark, base_dir)
    )


def popular_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category paths holding the most products according to the bridge."""
    return A.popular_categories(table(spark, base_dir, "wh_bridge"), _cat(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per leaf and whole-star bucket, first twenty in leaf order."""
    return A.rating_distribution(latest_facts(spark, base_dir), _cat(spark, base_dir))


def discount_vs_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating, reviews and selling price per discount band."""
    return A.discount_vs_rating(latest_facts(spark, base_dir))


def popular_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most-reviewed products of the latest snapshot."""
    return A.popular_products(latest_facts(spark, base_dir), _prod(spark, base_dir))


def price_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating, discount and reviews per price segment."""
    return A.price_segments(latest_facts(spark, base_dir))


def rating_by_price_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per price segment, for a bar chart."""
    return A.rating_by_price_segment(latest_facts(spark, base_dir))


def high_quality_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf categories with the largest share of excellent ratings."""
    return A.high_quality_categories(latest_facts(spark, base_dir), _cat(spark, base_dir))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per half-star rating bin."""
    return A.rating_histogram(latest_facts(spark, base_dir))


def top_categories_by_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf categories with the most reviews."""
    return A.top_categories_by_reviews(latest_facts(spark, base_dir), _cat(spark, base_dir))


def kpi_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue indicators for every slice of main category, price segment and rating bucket."""
    return A.kpi_cube(latest_facts(spark, base_dir), _cat(spark, base_dir))


def kpi_by_main_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue indicators per main category."""
    return A.kpi_by_main_category(latest_facts(spark, base_dir), _cat(spark, base_dir))


def quality_by_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and mean rating per category depth."""
    return A.quality_by_depth(latest_facts(spark, base_dir), _cat(spark, base_dir))


def category_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories in the dimension versus those used by the latest snapshot."""
    return A.category_coverage(latest_facts(spark, base_dir), _cat(spark, base_dir))


def best_deals_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best deals in every leaf category."""
    return A.best_deals_per_category(latest_facts(spark, base_dir), _cat(spark, base_dir))


def category_tree_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and fact rows under every node of the category hierarchy."""
    return A.category_tree_rollup(latest_facts(spark, base_dir), _cat(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per leaf (bounded rank error)."""
    return A.approx_price_quantiles(latest_facts(spark, base_dir), _cat(spark, base_dir))


# ------------------------------------------------------------------ profiling


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, rows, nulls and completeness of each raw feed column."""
    from shelfstar.operators.profiling import profile_columns as profile

    return profile(listings(spark, base_dir))


def feed_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines, repeated ids and null ids per delivery day."""
    from shelfstar.operators.profiling import feed_duplicates_report as report

    return report(listings(spark, base_dir))


def multi_category_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products listed under two or more category paths."""
    from shelfstar.operators.profiling import multi_category_products as multi

    return multi(listings(spark, base_dir))


# -------------------------------------------------------------------- history


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every selling-price change between a product's consecutive snapshots."""
    from shelfstar.operators.history import price_changes as changes

    return changes(table(spark, base_dir, "wh_snapshot"))


def price_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's prices with the dates from and to which they held."""
    from shelfstar.operators.history import price_history

    return price_history(table(spark, base_dir, "wh_snapshot"))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products added, dropped and kept between consecutive snapshot dates."""
    from shelfstar.operators.history import snapshot_diff as diff

    return diff(table(spark, base_dir, "wh_snapshot"))


def weekly_category_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rows, mean rating and mean discount per main category."""
    from shelfstar.operators.history import weekly_category_trends as trends

    return trends(table(spark, base_dir, "wh_snapshot"), _cat(spark, base_dir))


def current_product_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's row from its latest snapshot."""
    from shelfstar.operators.history import current_product_state as current

    return current(table(spark, base_dir, "wh_snapshot"))


def snapshot_double_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and products per snapshot date."""
    from shelfstar.operators.history import snapshot_double_loads as doubles

    return doubles(table(spark, base_dir, "wh_snapshot"))


# ----------------------------------------------------------------- statistics


def price_rating_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of rating with discount and price per main category."""
    from shelfstar.operators.statistics import price_rating_correlation as corr

    return corr(latest_facts(spark, base_dir), _cat(spark, base_dir))


def rating_vs_price_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of rating on log price and discount."""
    from shelfstar.operators.statistics import rating_vs_price_fit as fit

    return fit(latest_facts(spark, base_dir))


def approx_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct products per main category (within 5%)."""
    from shelfstar.operators.statistics import approx_distinct_products as approx

    return approx(listings(spark, base_dir))


# ------------------------------------------------------------ star reports


def _materialized_star(spark: SparkSession, base_dir: str, name: str) -> tuple[S.Star, str]:
    out = run_folder(spark, name)
    return _star(spark, base_dir), out


def star_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the star built from the feed, which must agree."""
    from shelfstar.plans.export import star_reconcile as reconcile

    star, _ = _materialized_star(spark, base_dir, "reconcile")
    return reconcile(listings(spark, base_dir), star)


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the four star tables (previews printed)."""
    from shelfstar.plans.export import table_summary as summary

    star, _ = _materialized_star(spark, base_dir, "summary")
    return summary(star, show=True)


def csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four star tables written as headered CSV folders in `out_dir` (a new
    folder by default), rows written per table."""
    from shelfstar.plans.export import csv_export as export

    return export(_star(spark, base_dir), out_dir or f"{run_folder(spark, 'csv-export')}/csv")


# ------------------------------------------------------------------ loads


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse copy conformed and loaded under its constraints; rows in, loaded, rejected."""
    from shelfstar.plans.warehouse_load import load

    return load(warehouse_tables(spark, base_dir), run_folder(spark, "warehouse"))


def category_key_extend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored category dimension extended with the feed's new paths."""
    from shelfstar.plans.incremental import category_key_extend as extend, feed_paths, flagged_rows

    out = run_folder(spark, "category-dim")
    rows = flagged_rows(listings(spark, base_dir))
    # Written once: numbering the new paths then reads these, not the feed.
    paths = materialize(feed_paths(rows), f"{out}-paths")
    merged = extend(rows, _cat(spark, base_dir), paths)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def product_dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored product dimension merged with the feed's latest attributes."""
    from shelfstar.plans.incremental import product_dim_upsert as upsert, flagged_rows

    out = run_folder(spark, "product-dim")
    rows = materialize(flagged_rows(listings(spark, base_dir)), f"{out}-rows")
    merged = upsert(rows, _prod(spark, base_dir))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_snapshot_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every feed day on top of the stored warehouse; days the stored
    fact already holds are skipped. Loading into an `out_dir` that was used before
    goes on from its categories and skips its days, too."""
    from shelfstar.plans.incremental import daily_snapshot_load as load_days

    out = out_dir or run_folder(spark, "daily-load")
    fact, categories = f"{out}/fact_product_snapshot", f"{out}/dim_category"
    snapshots = [table(spark, base_dir, "wh_snapshot")]
    if path_exists(spark, fact):
        snapshots.append(spark.read.parquet(fact))
    # One row per day.
    dates = {r[0] for s in snapshots for r in s.select("ingestion_date").distinct().collect()}
    return load_days(listings(spark, base_dir), _cat(spark, base_dir), sorted(dates - {None}), fact, categories)


def _published(spark: SparkSession, base_dir: str, root: str) -> Warehouse:
    """The warehouse published in `root`; at first a copy of the stored tables."""
    tables = warehouse_tables(spark, base_dir)
    names = {R.CATEGORIES: "wh_category", R.PRODUCTS: "wh_product", R.BRIDGE: "wh_bridge", R.FACTS: "wh_snapshot"}
    return R.open_or_adopt(spark, root, {name: tables[stored] for name, stored in names.items()})


def warehouse_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring categories, products, bridge and facts up to date with the feed in one
    run and report every snapshot date. The warehouse is published in `out_dir` (a
    new folder by default), where the next run goes on from it."""
    out = out_dir or run_folder(spark, "warehouse-refresh")
    before = _published(spark, base_dir, out)
    raw = read_listings(spark, _path(base_dir, "listings"), keep_original=True)
    return R.refresh_report(before, R.refresh(raw, before, run_folder(spark, "refresh-work")))


def category_key_reassign(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the categories in use without gaps, rewrite bridge and facts with the
    new keys, publish all of it in `out_dir` (a new folder by default) and return
    which key became which."""
    out = out_dir or run_folder(spark, "category-keys")
    return R.reassign_keys(_published(spark, base_dir, out)).read(R.KEY_CHANGES)


# ------------------------------------------------------------------ streams


def _feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfstar.streaming.feed import read_feed_stream

    # A pattern, since a stream takes a single file only as one; it fits the file
    # or the folder of that name.
    return read_feed_stream(spark, f"{base_dir.rstrip('/')}/listings.parque[t]")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, late lines and largest delay per scrape day, from the streamed feed."""
    from shelfstar.streaming.feed import read_late_arrivals, start_late_arrivals

    out = run_folder(spark, "late-arrivals")
    start_late_arrivals(_feed_stream(spark, base_dir), out).awaitTermination()
    return read_late_arrivals(spark, out)


def daily_listing_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-delivery-day indicators, from the streamed feed."""
    from shelfstar.streaming.feed import read_daily_kpis, start_daily_kpis

    out = run_folder(spark, "daily-kpis")
    start_daily_kpis(_feed_stream(spark, base_dir), out).awaitTermination()
    return read_daily_kpis(spark, out)


def listing_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fact snapshots ingested from the streamed feed, restart-safe."""
    from shelfstar.streaming.feed import read_ingested_fact, start_listing_ingest

    out = run_folder(spark, "stream-ingest")
    start_listing_ingest(_feed_stream(spark, base_dir), out).awaitTermination()
    return read_ingested_fact(spark, out)


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand the raw feed over as CSV and read it back with the CSV dialect:
    the result equals the raw listing scan (commas, quotes, pipes, line
    breaks and the rupee sign survive)."""
    from shelfstar.sources.csv import read_listings_csv, write_csv

    out = run_folder(spark, "csv-feed")
    write_csv(spark.read.parquet(_path(base_dir, "listings")), out)
    return read_listings_csv(spark, out)


def snapshot_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite every snapshot date that was loaded more than once without its
    exact repeats (only those dates' partitions are written) and report rows
    before and after per rewritten date."""
    from shelfstar.operators.history import rewrite_without_repeats, snapshot_double_loads as doubles

    snapshot = table(spark, base_dir, "wh_snapshot")
    report = doubles(snapshot).where(F.col("repeated_rows") > 0)
    # One row per affected snapshot date: a short list.
    dates = [r.ingestion_date for r in report.select("ingestion_date").collect()]
    out = run_folder(spark, "snapshot-repair")
    rewrite_without_repeats(snapshot, dates, out)
    if not dates:
        return report.select(
            "ingestion_date",
            F.col("fact_rows").alias("rows_before"),
            F.col("distinct_rows").alias("rows_after"),
        )
    written = spark.read.parquet(out).groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows_after"))
    return report.select("ingestion_date", F.col("fact_rows").alias("rows_before")).join(
        written, "ingestion_date"
    ).select("ingestion_date", "rows_before", "rows_after")
