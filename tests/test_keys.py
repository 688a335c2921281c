"""Dense keys number rows without gaps in the given order, across range partitions."""

from pyspark.sql import functions as F

from shelfstar.operators.keys import dense_keys


def test_numbering_follows_the_order_without_gaps(spark):
    df = spark.range(0, 5000).select(
        F.concat(F.lit("P"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("path"),
        F.sha2(F.col("id").cast("string"), 256).alias("first"),
    )
    order = [F.col("first").asc(), F.col("path").asc()]
    numbered = {r.path: r.k for r in dense_keys(df, order, key="k", start=11).collect()}
    assert sorted(numbered.values()) == list(range(11, 5011))
    by_first = sorted(df.collect(), key=lambda r: (r.first, r.path))
    assert [numbered[r.path] for r in by_first] == list(range(11, 5011))
