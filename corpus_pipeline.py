"""From raw documents to training sequences.

STAGES names the steps in order. Each takes a session, the documents that the
step before it kept, and the folder that holds the tables; its result is
written as Parquet and read again for the next one. All but the last return the
columns they were given.

Toxic documents go first, so that no clean copy is dropped for a toxic one; then
exact copies, which are cheap to find; then near copies; and what is left is
tokenised and packed with related documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import exact_dedup, near_dedup
from shelfstar.llm.queries import pack_documents, toxicity_model
from shelfstar.llm.skew import free_name, tag_rows
from shelfstar.llm.toxicity import scores
from shelfstar.sources.storage import run_folder

# Documents with this toxicity or more are rejected.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below TOXIC by a model trained on the labels in `sf_dir`.
    Empty texts stay."""
    name = free_name(docs, "toxicity")
    model = toxicity_model(spark, sf_dir)
    return scores(docs, "text", model, name).where(F.col(name) < TOXIC).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    folder = run_folder(spark, "drop-exact-copies")
    rows, number = tag_rows(docs, f"{folder}/rows")
    keys = rows.select(F.struct("doc_id", number).alias("id"), "text")
    found = exact_dedup.deduplicate(keys, "id", "text", f"{folder}/index", folder, "documents")
    dropped = found.where("NOT kept").select(F.col(f"id.{number}"))
    return rows.join(dropped, number, "left_anti").drop(number)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    doc_id; a document without an id only if the group has no other."""
    folder = run_folder(spark, "drop-near-copies")
    rows, number = tag_rows(docs, f"{folder}/rows")
    keys = rows.select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number).alias("id"), "text"
    )
    found = near_dedup.near_duplicates(keys, "id", "text", folder)
    dropped = found.where("id != component_id").select(F.col(f"id.{number}"))
    return rows.join(dropped, number, "left_anti").drop(number)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4096 token ids, one row per piece of a document."""
    return pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; returns the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
