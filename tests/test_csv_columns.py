"""CSV columns are found by name, and fields come back as they were written."""

import csv

import pytest

from pyspark.sql import functions as F
from shelfstar.sources.csv import read_csv_as, read_csv_text, write_csv


def test_columns_are_matched_by_the_header(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text('b,a\n1,"x, y"\n')
    assert [tuple(r) for r in read_csv_text(spark, str(path), ["a", "b"]).collect()] == [("x, y", "1")]
    with pytest.raises(Exception, match="missing"):
        read_csv_text(spark, str(path), ["a", "missing"])


def test_files_without_line_breaks_in_fields_can_be_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n" + "".join(f'{i},"x, ""{i}"""\n' for i in range(2000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        whole, split = (read_csv_text(spark, str(tmp_path), ["b", "a"], multi_line=m) for m in (True, False))
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert tasks[0] == 1 < tasks[1]
        assert sorted(whole.collect()) == sorted(split.collect()) and split.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_fields_are_quoted_one_by_one(spark, tmp_path):
    # Made-up fields with everything that needs quotes, and some that do not.
    rows = [("a|b", " x", "y\t", "a,b"), (None, "", "plain text", 'say "hi"'), ("₹ é", "l1\nl2", " é", "x\r")]
    made = spark.createDataFrame(rows, 'a string, `b,c` string, d string, e string').coalesce(1)
    write_csv(made, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_bytes().decode() == (
        'a,"b,c",d,e\n'
        '"a|b"," x","y\t","a,b"\n'
        ',"",plain text,"say ""hi"""\n'
        '₹ é,"l1\nl2"," é","x\r"\n'
    )
    assert read_csv_as(spark, str(tmp_path / "out"), made).collect() == made.collect()
    write_csv(made.limit(0), str(tmp_path / "empty"))
    assert read_csv_as(spark, str(tmp_path / "empty"), made).count() == 0


def test_a_long_table_is_written_as_several_whole_files(spark, tmp_path):
    made = spark.range(0, 1000, 1, 2).select("id", F.concat(F.lit('a\n"b",'), "id").alias("text"))
    write_csv(made, str(tmp_path), file_rows=200)
    files = [file.read_text() for file in tmp_path.glob("part-*")]
    assert sorted(text.count(',"a\n') for text in files) == [100, 100, 200, 200, 200, 200]
    assert all(text.startswith("id,text\n") and text.count("id,text") == 1 for text in files)
    assert sorted(read_csv_as(spark, str(tmp_path), made).collect()) == made.collect()


def _csv(path, header, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(header)
        writer.writerows([[row.get(c, "") for c in header] for row in rows])
