"""Declared schemas: the raw listing feed and the four warehouse tables.

The warehouse schemas follow the DDL column order; constraints that Spark's
file tables do not enforce (keys, not-null, text widths, references) are
declared here as data and checked by `shelfstar.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The scraped text columns of a listing, all read as nullable strings.
LISTING_TEXT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
    "about_product",
    "img_link",
    "product_link",
)

LISTINGS_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in LISTING_TEXT_COLUMNS]
    + [
        StructField("ingestion_date", DateType(), True),
        StructField("scraped_at", TimestampType(), True),
        StructField("feed_row", LongType(), True),
    ]
)

_LEVELS = [StructField(f"cat_l{i}", StringType(), True) for i in range(1, 8)]

DIM_CATEGORY_SCHEMA = StructType(
    [
        StructField("category_key", IntegerType(), False),
        StructField("category_path", StringType(), False),
        StructField("cat_leaf", StringType(), True),
        StructField("cat_depth", IntegerType(), False),
    ]
    + _LEVELS
)

DIM_PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), False),
        StructField("product_name", StringType(), False),
        StructField("img_link", StringType(), True),
        StructField("product_link", StringType(), True),
        StructField("cat_leaf", StringType(), True),
    ]
)

BRIDGE_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), False),
        StructField("category_key", IntegerType(), False),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), False),
        StructField("category_key", IntegerType(), False),
        StructField("discounted_price", DecimalType(10, 2), True),
        StructField("actual_price", DecimalType(10, 2), True),
        StructField("discount_percentage", DecimalType(5, 2), True),
        StructField("rating", DecimalType(5, 2), True),
        StructField("rating_count", IntegerType(), True),
        StructField("ingestion_date", DateType(), False),
    ]
)

# DDL table names in load order: dimensions before the tables that reference
# them.
DDL_SCHEMAS = {
    "dim_category": DIM_CATEGORY_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "bridge_product_category": BRIDGE_SCHEMA,
    "fact_product_snapshot": FACT_SCHEMA,
}

# Primary and unique keys of each DDL table.
KEYS = {
    "dim_category": (("category_key",), ("category_path",)),
    "dim_product": (("product_id",),),
    "bridge_product_category": (("product_id", "category_key"),),
    "fact_product_snapshot": (),
}

# Columns declared NOT NULL beyond the primary keys.
NOT_NULL = {
    "dim_category": ("category_path", "cat_depth"),
    "dim_product": ("product_name",),
    "bridge_product_category": ("product_id", "category_key"),
    "fact_product_snapshot": ("product_id", "category_key", "ingestion_date"),
}

# Declared text widths: VARCHAR(50) ids, VARCHAR(255) leaf and levels.
TEXT_WIDTHS = {
    "dim_category": {"cat_leaf": 255, **{f"cat_l{i}": 255 for i in range(1, 8)}},
    "dim_product": {"product_id": 50, "cat_leaf": 255},
    "bridge_product_category": {"product_id": 50},
    "fact_product_snapshot": {"product_id": 50},
}

# Foreign keys: (child table, column) -> (parent table, column).
FOREIGN_KEYS = {
    ("bridge_product_category", "product_id"): ("dim_product", "product_id"),
    ("bridge_product_category", "category_key"): ("dim_category", "category_key"),
    ("fact_product_snapshot", "product_id"): ("dim_product", "product_id"),
    ("fact_product_snapshot", "category_key"): ("dim_category", "category_key"),
}
