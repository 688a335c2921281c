"""Allow or block web pages by their URL: explicit rules first, a classifier else.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4)
FEATURES = 1 << 14
# Labelled URLs used for training at most.
TRAINING_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for `host` and its subdomains where the path starts with `path`."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z
    lower-cased; empty for a null URL or one without `://`."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fits, F.lit(None))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with where it is from."""

    def of(text: Column, mark: str, size: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(marked, i, F.lit(size))))

    return F.concat(*[of(text, mark, size) for text, mark in ((host, "h"), (path, "p")) for size in GRAMS])


def train(labelled: DataFrame, max_rows: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit on `labelled` (host, path, verdict). Repeated URLs count once, and at
    most `max_rows`, chosen by a hash, are used. None if one verdict is missing."""
    rows = (
        labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "label")
        .limit(max_rows)
        .withColumn("grams", _grams(F.col("host"), F.col("path")))
        .cache()
    )
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(
            stages=[
                HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
                LogisticRegression(regParam=0.01, maxIter=30, probabilityCol="chance"),
            ]
        ).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, id_col: str, url_col: str, rules: list[Rule], model: PipelineModel | None) -> DataFrame:
    """One row per page: its id, host, path, rule (null if none fits), verdict
    and `chance`, the classifier's probability of `block` (null without a model).

    The rule's verdict holds where there is one, else `block` from a chance of
    one half. Without a model, pages without a rule are allowed. Null URLs have
    an empty host and path and are judged by these.
    """
    rows = _split(pages, id_col, url_col, rules)
    if model is None:
        rows = rows.withColumn("chance", F.lit(None).cast("double"))
    else:
        grams = rows.withColumn("grams", _grams(F.col("host"), F.col("path")))
        rows = model.transform(grams).withColumn("chance", vector_to_array("chance")[1])
    learned = F.when(F.col("chance") >= 0.5, "block").otherwise("allow")
    return rows.select(
        F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"), "chance",
    )


def _split(pages: DataFrame, id_col: str, url_col: str, rules: list[Rule]) -> DataFrame:
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    return rows.withColumn("match", matching_rule(rules, F.col("host"), F.col("path")))


def labelled_by_rules(pages: DataFrame, url_col: str, rules: list[Rule]) -> DataFrame:
    """URLs that a rule decides, as labelled examples (host, path, verdict)."""
    found = _split(pages.withColumn(url_col, F.col(url_col)), url_col, url_col, rules)
    return found.where("match IS NOT NULL").select("host", "path", "match.verdict")
