"""Conform a copy of the warehouse tables to the declared DDL and load what
passes its constraints.

Columns are matched by name and cast to the DDL types. Exact repeated rows
collapse (except in the fact, where repeats are measures). A row is rejected
when a key column is null, its key value is still on several rows (all of
them go), a NOT NULL column is null, a text value exceeds its declared width,
or - for the bridge and the fact - it references a product or category that
was not loaded. Dimensions are written before the tables that reference them;
rejected rows are written with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfstar.functions.flags import names_where
from shelfstar.sources import schemas
from shelfstar.sources.storage import path_exists

SOURCE_TABLES = {
    "dim_category": "wh_category",
    "dim_product": "wh_product",
    "bridge_product_category": "wh_bridge",
    "fact_product_snapshot": "wh_snapshot",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the DDL columns by name and cast them to the DDL types."""
    schema = schemas.DDL_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _row_rules(table: str) -> list[tuple[str, Column]]:
    rules = []
    # The first declared key is the primary key; later ones are unique keys,
    # whose nulls are covered by NOT NULL.
    keys = schemas.KEYS[table]
    key_cols = list(keys[0]) if keys else []
    for c in key_cols:
        rules.append((f"null_key:{c}", F.col(c).isNull()))
    for c in schemas.NOT_NULL[table]:
        if c not in key_cols:
            rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c, width in schemas.TEXT_WIDTHS[table].items():
        rules.append((f"too_long:{c}", F.char_length(F.col(c)) > width))
    return rules


def _flag_repeated(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Mark rows whose non-null key value occurs on several rows. Repeated
    key values are found by a partial aggregate and joined back; the join
    side holds only repeated values."""
    name = "_dup_" + "_".join(key)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (
        df.where(not_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*key, F.lit(True).alias(name))
    )
    return df.join(repeated, list(key), "left").withColumn(
        name, F.when(F.col(name), F.lit("duplicate_key:" + ",".join(key)))
    )


def validate(df: DataFrame, table: str) -> DataFrame:
    """Add `reasons`, the list of constraints a conformed row breaks (keys,
    not-null, widths; references are checked by `load`)."""
    rows = df if table == "fact_product_snapshot" else df.distinct()
    dup_cols = []
    for key in schemas.KEYS[table]:
        rows = _flag_repeated(rows, key)
        dup_cols.append(F.col("_dup_" + "_".join(key)))
    no_reason = F.array().cast("array<string>")
    reasons = F.concat(
        names_where(_row_rules(table)),
        *[F.when(c.isNotNull(), F.array(c)).otherwise(no_reason) for c in dup_cols],
    )
    out = rows.withColumn("reasons", reasons)
    return out.select(*schemas.DDL_SCHEMAS[table].fieldNames(), "reasons")


def _check_references(df: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Append a reason for each reference whose value is not among loaded
    parent keys (parents reduced to distinct keys first)."""
    for (child, col), (parent, pcol) in schemas.FOREIGN_KEYS.items():
        if child != table:
            continue
        flag = f"_fk_{col}"
        keys = loaded[parent].select(F.col(pcol).alias(col)).distinct().withColumn(flag, F.lit(True))
        df = df.join(keys, col, "left").withColumn(
            "reasons",
            F.when(
                F.col(col).isNotNull() & F.col(flag).isNull(),
                F.concat(F.col("reasons"), F.array(F.lit(f"unknown_reference:{col}"))),
            ).otherwise(F.col("reasons")),
        ).drop(flag)
    return df


def read_loaded(spark, path: str, table: str) -> DataFrame:
    """The loaded rows of one table written by `load`, in DDL columns (empty
    when every row was rejected)."""
    schema = schemas.DDL_SCHEMAS[table]
    if not path_exists(spark, f"{path}/outcome=loaded"):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{path}/outcome=loaded")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_rejected(spark, path: str, table: str) -> DataFrame:
    """The rejected rows of one table written by `load`, with `reasons`
    (empty when every row was loaded)."""
    if path_exists(spark, f"{path}/outcome=rejected"):
        return spark.read.parquet(f"{path}/outcome=rejected")
    fields = list(schemas.DDL_SCHEMAS[table].fields)
    schema = StructType(fields + [StructField("reasons", ArrayType(StringType()), True)])
    return spark.createDataFrame([], schema)


def load(sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Conform, validate and write the four tables under `out_dir` (one
    folder per DDL table, partitioned into `outcome=loaded` and
    `outcome=rejected` rows, the latter with their reasons), register the
    loaded tables as temporary views by their DDL names, and report rows in,
    loaded and rejected per table."""
    spark = next(iter(sources.values())).sparkSession
    loaded: dict[str, DataFrame] = {}
    report = []
    for i, (table, source) in enumerate(SOURCE_TABLES.items()):
        raw = sources[source]
        checked = validate(conform(raw, table), table)
        checked = _check_references(checked, table, loaded)
        # One write per table: loaded and rejected rows land in two
        # partitions of the same folder, so the largest table is written once.
        path = f"{out_dir}/{table}"
        outcome = F.when(F.size("reasons") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
        checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
        checked = spark.read.parquet(path).drop("outcome")
        loaded[table] = read_loaded(spark, path, table)
        loaded[table].createOrReplaceTempView(table)
        # Input rows and checked rows meet in one aggregate: no join needed.
        tagged = raw.select(F.lit(1).alias("_in"), F.lit(None).cast("int").alias("_ok")).unionByName(
            checked.select(
                F.lit(0).alias("_in"), F.when(F.size("reasons") == 0, 1).otherwise(0).alias("_ok")
            )
        )
        report.append(
            tagged.agg(
                F.sum("_in").cast("bigint").alias("rows_in"),
                F.count_if(F.col("_ok") == 1).alias("rows_loaded"),
                F.count_if(F.col("_ok") == 0).alias("rows_rejected"),
            ).select(F.lit(i).alias("_order"), F.lit(table).alias("table_name"), "rows_in", "rows_loaded", "rows_rejected")
        )
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out.orderBy("_order").drop("_order")
