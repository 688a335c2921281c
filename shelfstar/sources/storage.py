"""Shared scratch storage.

Jobs cut long lineages and hand results between stages by writing Parquet into
the folder the cluster names in `spark.checkpoint.dir`. A session without that
setting uses a folder in its warehouse, which executors share too; only a
session that runs on one machine gets a local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set here when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if re.fullmatch(r"local(\[.*\])?", sc.master):
            configured = tempfile.mkdtemp(prefix="shelfstar-checkpoints-")
        else:
            configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfstar/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other storage errors are raised."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back: the plan below is computed once,
    and a lost executor re-reads the files instead of recomputing the
    lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
