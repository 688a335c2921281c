"""Streams survive restarts and replays; loads are idempotent; CSV survives a
round trip."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfstar import jobs
from shelfstar.plans.export import csv_export
from shelfstar.sources.storage import run_folder


def _deliveries(spark, base, parts=4):
    """Split the feed into delivery files by feed_row range, in feed order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    raw = spark.read.parquet(f"{base}/listings.parquet")
    bounds = raw.agg(F.min("feed_row"), F.max("feed_row")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        raw.where((F.col("feed_row") >= lo) & (F.col("feed_row") < lo + step)).coalesce(1).write.parquet(
            f"{folder}/part{i}"
        )
    # A copy of the first delivery arrives again later: replayed lines.
    raw.where(F.col("feed_row") < bounds[0] + step).coalesce(1).write.parquet(f"{folder}/part9-replay")
    return folder


def _files_in_order(folder):
    return sorted(os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


def test_snapshot_repair_removes_only_repeats(spark, sf_small):
    from shelfstar.operators.history import rewrite_without_repeats, snapshot_double_loads

    snapshot = jobs.table(spark, sf_small, "wh_snapshot")
    report = snapshot_double_loads(snapshot)
    dates = [r.ingestion_date for r in report.where("repeated_rows > 0").collect()]
    assert dates
    out = run_folder(spark, "t-repair")
    rewrite_without_repeats(snapshot, dates, out)
    repaired = spark.read.parquet(out)
    assert sorted(r.ingestion_date for r in repaired.select("ingestion_date").distinct().collect()) == sorted(dates)
    assert repaired.count() == repaired.distinct().count()
    expected = snapshot.where(F.col("ingestion_date").isin(*dates)).distinct().count()
    assert repaired.count() == expected
