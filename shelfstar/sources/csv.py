"""Headered CSV hand-off files in one dialect for writing and reading.

RFC 4180 quoting: fields holding the delimiter, a quote, a pipe or a line break,
or white space at an edge, are quoted and quotes are doubled; values are never
trimmed; a null is an empty field and an empty string a quoted empty field; UTF-8
throughout. Spark's own writer quotes either fewer fields or nulls as well, so lines
are put together here and written as text. A file whose fields may hold line breaks
cannot be split and is read by one task, so a long table is written as several files;
pass `multi_line=False` for files without such fields, which are then split over tasks.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfstar.sources.listings import null_tokens
from shelfstar.sources.schemas import LISTINGS_SCHEMA

# Timestamps keep microseconds and their UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Fields that are quoted: those with the delimiter, a quote, a pipe or a line break,
# with white space at an edge, and empty strings, which nulls are not.
QUOTED = r'[,"|\r\n]|^[\s\p{Z}]|[\s\p{Z}]\z|^\z'

# Rows of a written file at most.
FILE_ROWS = 100_000

# On reading, an unquoted empty field maps to the NUL marker and from there to
# null, while a quoted empty field stays an empty string.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _field(value: Column) -> Column:
    """A text as it stands in a line; a null is an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(QUOTED), quoted).otherwise(value), F.lit(""))


def _text(df: DataFrame, name: str) -> Column:
    value = F.col(f"`{name}`")
    is_time = isinstance(df.schema[name].dataType, TimestampType)
    return F.date_format(value, TIMESTAMP_FORMAT) if is_time else value.cast("string")


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write `df` as a folder of CSV files that each begin with a header and have up to
    `file_rows` rows, replacing earlier output. An empty table is one file with a header
    only."""
    header = df.sparkSession.range(1).select(F.concat_ws(",", *[_field(F.lit(c)) for c in df.columns]))
    names = F.lit(header.first()[0])
    line = F.concat_ws(",", *[_field(_text(df, c)) for c in df.columns])
    # Numbers restart in the lower 33 bits with every task, which begins a new file after
    # every `file_rows` rows.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % file_rows == 0
    lines = df.select(F.when(first, F.concat(names, F.lit("\n"), line)).otherwise(line).alias("line"))
    writer = (lines if not df.isEmpty() else header).write.mode("overwrite").option("maxRecordsPerFile", file_rows)
    writer.text(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read a CSV file or folder with every column as a nullable string (no
    schema inference). Columns are found by the names in the header, in any
    order; a missing one is an error."""
    text = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).csv(path)
    return text.select(*[F.col(f"`{c}`") for c in columns])


def read_csv_as(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a CSV folder as strings and cast each column to `like`'s type."""
    text = read_csv_text(spark, path, like.columns)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def read_listings_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A listing feed delivered as CSV: the declared columns as strings, typed
    date, timestamp and line columns, and missing-value tokens nulled."""
    text = read_csv_text(spark, path, LISTINGS_SCHEMA.fieldNames(), multi_line)
    typed = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTINGS_SCHEMA.fields])
    return null_tokens(typed)


def _header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a file; none if the file is empty."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        text = lines.readLine() or ""
        while text.count('"') % 2 and (more := lines.readLine()) is not None:
            text += "\n" + more
    finally:
        lines.close()
    return next(csv.reader([text.removeprefix("\ufeff")]), [])


def read_csv_files(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """All CSV files at `path` (a file, folder or pattern), whose headers may differ:
    `columns` as strings, found by name in each file, and `line_order`, which orders
    the rows by file name and line. Other columns are ignored; a file that lacks one
    of `columns` is an error, an empty one has no rows.

    Files with the same header are read together."""
    by_header = defaultdict(list)
    for uri in sorted(spark.read.text(path).inputFiles()):
        file = unquote(uri)
        header = _header(spark, file)
        missing = [c for c in columns if c not in header]
        if header and missing:
            raise ValueError(f"{file} lacks the columns {', '.join(missing)}")
        if header:
            by_header[tuple(header)].append(file)
    order = "struct(_metadata.file_path AS file, _metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
    parts = []
    for header, files in by_header.items():
        places = [f"c{n}" for n in range(len(header))]
        text = (
            spark.read.options(**READ_OPTIONS)
            .option("multiLine", multi_line)
            .schema(", ".join(f"{p} string" for p in places))
            .csv([re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files])
        )
        own = [F.col(places[header.index(c)]).alias(c) for c in columns]
        parts.append(text.select(*own, F.expr(order).alias("line_order")))
    if not parts:
        types = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], f"{types}, line_order struct<file: string, block: bigint, line: bigint>")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
