"""Dense surrogate keys.

Keys are numbered 1..N (or from any start) in a total order given by the
caller. Rows are range-partitioned on the order, numbered inside each partition,
and shifted by the number of rows in earlier partitions, so no task ever holds
more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.sources.storage import materialize, run_folder


def dense_keys(
    df: DataFrame, order: Sequence[Column], key: str = "category_key", start: int | Column = 1
) -> DataFrame:
    """Add `key` = start, start + 1, ... in `order`, which must be total (no
    ties) for the keys to be deterministic.

    Rows are written once in range partitions, which fixes their places; each
    partition's first number is the number of rows in those before it."""
    path = run_folder(df.sparkSession, "dense-keys")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        ),
        path,
    )
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a proven small side.
    offsets = sizes.withColumn("_offset", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).select(
        "_part", "_offset"
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_offset") + F.col("_pos") + first).cast("int"))
        .drop("_part", "_pos", "_offset")
    )
