"""The raw listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.sources.schemas import LISTING_TEXT_COLUMNS, LISTINGS_SCHEMA

# Text that a CSV-era feed used for a missing value; an exact, case-sensitive
# match of a whole field becomes null.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens(df: DataFrame, columns=LISTING_TEXT_COLUMNS, tokens=NA_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in the given text columns; every
    other value is kept byte for byte. The rewrite is one projection given
    as SQL text, so building it costs a single call into the JVM."""
    present = set(c for c in columns if c in df.columns)
    token_list = ", ".join(_sql_string(t) for t in tokens)
    exprs = [
        f"CASE WHEN `{c}` IN ({token_list}) THEN NULL ELSE `{c}` END AS `{c}`" if c in present else f"`{c}`"
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def read_listings(spark: SparkSession, path: str, keep_original: bool = False) -> DataFrame:
    """Read the listing feed with its declared schema (no inference) and null
    out missing-value tokens; `keep_original` adds the columns as delivered in
    the struct `original`. Column pruning and filters still reach the
    Parquet scan because the token rewrite is a plain projection."""
    raw = spark.read.schema(LISTINGS_SCHEMA).parquet(path)
    if keep_original:
        raw = raw.withColumn("original", F.struct(*LISTINGS_SCHEMA.fieldNames()))
    return null_tokens(raw)
