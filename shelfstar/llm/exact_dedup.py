"""Exact duplicate texts, through a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, that
outlives the session. A new batch is first reduced to one row per digest; a
sort-merge anti-join with the index (which is not shuffled again) finds the
digests that are new, and these are appended with the name of the batch. A batch
that is run again, after a failure or by mistake, is compared with the other batches
only, so it gets the same result. Texts are equal when they are identical without any
change; a null text equals an empty one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.skew import join_by_size
from shelfstar.sources.storage import materialize


class DigestIndex:
    """Digests of all texts seen so far, with the id of the row that stays.

    `path` is a folder on shared storage; an index made there by an earlier
    session is opened again. `id_type` is the SQL type of the ids and `buckets`
    the number of buckets: both must be what the index was made with.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str, buckets: int = 64):
        self.spark = spark
        self.table = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        """One row per digest: digest, keep_id, and the batch that brought it."""
        return self.spark.table(self.table)

    def append(self, new: DataFrame) -> None:
        """Add rows (digest, keep_id, batch) whose digests the index does not hold."""
        new.select("digest", "keep_id", "batch").repartition(self.buckets, "digest").write.insertInto(
            self.table
        )


def deduplicate(
    docs: DataFrame, id_col: str, text_col: str, index_path: str, folder: str, batch: str
) -> DataFrame:
    """One row per row of `docs`: its id, `keep_id` (the row that stays for this
    text), `group_size` (rows of `docs` with the text), `kept` and `digest`.

    Of equal texts the row with the largest id stays, unless the index already
    held the text from another batch: then no new row is kept and `keep_id` is the
    earlier one. `batch` names these rows; run again under the same name, they give
    the same result.
    Rows repeated with the same id count one by one and one of them is kept; a
    null id is smaller than any other. `folder` takes intermediate tables.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = materialize(
        docs.select(
            F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias(
                "row_id"
            ),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        ),
        f"{folder}/digests",
    )
    groups = rows.groupBy("digest").agg(
        F.max("row_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    index = DigestIndex(spark, index_path, f"struct<id:{id_type},row:bigint>")
    held = index.read().where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("held_id")).hint("merge")
    new = groups.join(held, "digest", "left_anti").withColumn("is_new", F.lit(True))
    known = groups.drop("keep_id").join(held, "digest").withColumnRenamed("held_id", "keep_id")
    decided = materialize(
        new.unionByName(known.withColumn("is_new", F.lit(False))), f"{folder}/groups"
    )
    earlier_run = index.read().where(F.col("batch") == batch).hint("merge")
    index.append(decided.where("is_new").join(earlier_run, "digest", "left_anti").withColumn("batch", F.lit(batch)))
    return join_by_size(rows, decided, "digest", "group_size", rows.count()).select(
        F.col("row_id.id").alias(id_col),
        F.col("keep_id.id").alias("keep_id"),
        "group_size",
        (F.col("is_new") & (F.col("row_id") == F.col("keep_id"))).alias("kept"),
        "digest",
    )
