"""Warehouse tables that are published together, as one version.

A run writes new folders and then one small file that names, for every table, the
folders that hold its rows. Only that file makes a version: a run that stops before
it leaves the version before as it was, and readers never see tables of two runs.
A table can keep the folders it had and add one, so that rows written once are not
written again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Warehouse:
    """One version of the warehouse in folder `root`; number 0 has no tables yet."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        """The rows of a table in this version."""
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in self.folders[table]])

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder, which no version holds before `publish`, and
        return its name."""
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, folders: dict[str, list[str]]) -> Warehouse:
        """Make the next version: the tables in `folders`, all others as they are.
        Fails if another run has published that version meanwhile."""
        new = Warehouse(self.spark, self.root, self.number + 1, {**self.folders, **folders})
        files, path = _files(self.spark, self.root)
        target = path(f"{self.root}/versions/{new.number:08d}.json")
        draft = path(f"{self.root}/versions/_{uuid.uuid4().hex}")
        with_content = files.create(draft, False)
        with_content.write(json.dumps(new.folders).encode())
        with_content.close()
        # Renamed when complete, so that a version is never half written.
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"version {new.number} of {self.root} was published by another run")
        return new


def _files(spark: SparkSession, root: str):
    """The file system of `root`, and its type of paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(root).getFileSystem(spark._jsc.hadoopConfiguration()), path


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The latest version in `root`, or number 0 if nothing was published there."""
    root = root.rstrip("/")
    files, path = _files(spark, root)
    versions = path(f"{root}/versions")
    names = [f.getPath().getName() for f in files.listStatus(versions)] if files.exists(versions) else []
    names = sorted(n for n in names if n[0].isdigit())
    if not names:
        return Warehouse(spark, root)
    content = spark.read.text(f"{root}/versions/{names[-1]}", wholetext=True).first()[0]
    return Warehouse(spark, root, int(names[-1].split(".")[0]), json.loads(content))
