"""Lines that come late or twice, and tables written again, lose nothing."""

import datetime as dt

import pytest

from shelfstar import jobs
from shelfstar.sources.schemas import LISTINGS_SCHEMA

from tests.rows import listing

NEW, OLD = dt.date(2026, 12, 20), dt.date(2026, 11, 2)


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_count_every_line_of_a_file_or_folder(spark, tmp_path, as_folder):
    rows = [listing(i, f"Q{i:09d}", ingestion_date=NEW if i < 10 else OLD) for i in range(15)]
    feed = spark.createDataFrame(rows + rows[:2], LISTINGS_SCHEMA).coalesce(1)
    feed.write.parquet(str(tmp_path / "written"))
    if as_folder:
        (tmp_path / "written").rename(tmp_path / "listings.parquet")
    else:
        next((tmp_path / "written").glob("*.parquet")).rename(tmp_path / "listings.parquet")
    base = str(tmp_path)
    assert sum(r["lines"] for r in jobs.late_arrivals(spark, base).collect()) == 15
    days = {r["ingestion_date"]: r["feed_lines"] for r in jobs.daily_listing_kpis(spark, base).collect()}
    assert days == {NEW: 10, OLD: 5}
    assert jobs.listing_stream_ingest(spark, base).count() == 15
