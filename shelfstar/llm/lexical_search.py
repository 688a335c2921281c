"""Ranked lexical search of many texts for a table of queries.

The inverted index is cut into shards of neighbouring documents, each with the
postings of all its terms, and written once. A shard is searched one term at a
time, rarest first, with one accumulator per document met so far. Once the terms
to come cannot lift a new document to the k-th best partial score, no more
accumulators are made; those that exist are completed exactly. The best of all
shards are then ranked together, so the result is that of scoring every document.

Terms are runs of letters and digits and of anything outside ASCII; A-Z are
lower-cased and nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfstar.llm.words import slices
from shelfstar.sources.storage import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What each byte of a UTF-8 text becomes: a space between terms.
_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
# A shard holds about this many bytes of text.
SHARD_BYTES = 16 << 20
# Queries are sent to the tasks in blocks of about this many terms.
BLOCK_TERMS = 200_000


@dataclass
class LexicalIndex:
    """`postings` has one row per shard and term, with the places of the documents
    that hold it and how often each does; the row without a term lists the
    shard's documents and their lengths. `documents` and `terms` count the
    documents with at least one term and all their terms."""

    postings: DataFrame
    documents: int
    terms: int


def query_terms(text: Column) -> Column:
    """The distinct terms of a text; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of unsigned 32-bit integers as one binary value each."""
    offsets = np.r_[starts, len(values)].astype(np.int32) * 4
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))]
    )


def _shard(batch: pa.RecordBatch) -> tuple[pa.Array, dict]:
    """Ids of the rows in ascending order, null last, and their postings."""
    order = pc.sort_indices(batch.column("id"), null_placement="at_end")
    texts = pc.fill_null(batch.column("text"), "").take(order)
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_BYTES))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain]))
    words = split.flatten().dictionary_encode()
    terms, word = words.dictionary, words.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    # Splitting leaves empty words where a text begins or ends with a space.
    filled = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[word]
    word, doc = word[filled], doc[filled]
    pairs, counts = np.unique(word.astype(np.int64) * len(texts) + doc, return_counts=True)
    term, place = np.divmod(pairs, max(len(texts), 1))
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    return batch.column("id").take(order), {
        "term": terms.take(pa.array(term[starts])),
        "documents": np.diff(np.r_[starts, len(term)]),
        "places": _binary(place, starts),
        "counts": _binary(counts, starts),
        "lengths": np.bincount(doc, minlength=len(texts)),
    }


def build_index(docs: DataFrame, id_col: str, text_col: str, folder: str) -> LexicalIndex:
    """The inverted index of `docs`, written to `folder`. Null texts have no
    terms; repeated rows, and rows without an id, are documents of their own."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", SHARD_BYTES):
            ids, found = _shard(batch)
            n, lengths = len(found["term"]), found["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + 1, shard)),
                    pa.concat_arrays([found["term"].cast(pa.string()), pa.nulls(1, pa.string())]),
                    pa.array(np.r_[found["documents"], np.count_nonzero(lengths)].astype(np.int64)),
                    pa.concat_arrays([found["places"], pa.nulls(1, pa.binary())]),
                    pa.concat_arrays([found["counts"], _binary(lengths, np.zeros(1, int))]),
                    pa.array(np.r_[np.zeros(n, np.int64), lengths.sum()]),
                    pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(ids)], pa.int32()), ids),
                ],
                ["shard", "term", "documents", "places", "counts", "total", "ids"],
            )
            shard += 1

    schema = (
        "shard long, term string, documents long, places binary, counts binary, total long, "
        f"ids array<{id_type}>"
    )
    postings = materialize(rows.mapInArrow(index, schema), folder)
    size = postings.where("term IS NULL").agg(F.sum("documents"), F.sum("total")).first()
    return LexicalIndex(postings, size[0] or 0, size[1] or 0)


def best_places(
    own: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the `k` best of a shard's `documents`, equal scores by
    place. `own` holds, rarest term first, each term's places and what it adds to
    the score there."""
    scores = np.zeros(documents, np.int64)
    bounds = [int(gains.max()) for _, gains in own]
    done, rest = 0, sum(bounds)
    held = None
    for (places, gains), bound in zip(own, bounds):
        if held is None and done > rest and documents > k:
            if np.partition(scores, documents - k)[documents - k] > rest:
                held = scores > 0
        if held is not None:
            known = held[places]
            places, gains = places[known], gains[known]
        scores[places] += gains
        done, rest = done + bound, rest - bound
    found = np.flatnonzero(scores)
    if len(found) > k:
        least = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= least]
    found = found[np.lexsort((found, -scores[found]))][:k]
    return found, scores[found]


def _blocks(queries: DataFrame, limit: int) -> Iterator[list[Row]]:
    """The queries in runs of about `limit` terms; one with more is alone."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row["terms"]) > limit:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["terms"])
    if block:
        yield block


def _search_block(index: LexicalIndex, block: list[Row], k: int) -> DataFrame:
    """The `k` best documents of every shard for each query of the block."""
    spark = index.postings.sparkSession
    names = sorted({term["term"] for row in block for term in row["terms"]})
    wanted = spark.createDataFrame([(None,), *[(n,) for n in names]], "wanted string")
    # Rarest first.
    items = [[(t["term"], t["weight"]) for t in sorted(row["terms"])] for row in block]
    documents, terms = index.documents, index.terms

    def search(table: pa.Table) -> pa.Table:
        found, ids, norm = {}, None, None
        rows = table.select(["term", "places", "counts", "ids"]).to_batches()
        for batch in rows:
            for at in np.flatnonzero(pc.is_null(batch.column("term")).to_numpy(zero_copy_only=False)):
                ids = batch.column("ids").slice(at, 1).flatten()
                lengths = np.frombuffer(batch.column("counts")[int(at)].as_buffer(), "<u4")
                norm = 8 * (10 + 90 * lengths.astype(np.int64) * documents // max(terms, 1))
        for batch in rows:
            for term, places, counts in zip(*(batch.column(c) for c in ("term", "places", "counts"))):
                if term.is_valid:
                    at = np.frombuffer(places.as_buffer(), "<u4")
                    times = np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
                    found[term.as_py()] = at, 1_000_000_000 * times // (1000 * times + norm[at])
        query, place, score = [], [], []
        for number, item in enumerate(items):
            own = [(found[t][0], weight * found[t][1]) for t, weight in item if t in found]
            places, scores = best_places(own, len(norm), k)
            query.append(np.full(len(places), number, np.int32))
            place.append(places)
            score.append(scores)
        return pa.table(
            [np.concatenate(query), ids.take(pa.array(np.concatenate(place))), np.concatenate(score)],
            ["number", "doc_id", "score"],
        )

    id_type = index.postings.schema["ids"].dataType.elementType.simpleString()
    return (
        index.postings.join(F.broadcast(wanted), F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
        .groupBy("shard")
        .applyInArrow(search, f"number int, doc_id {id_type}, score long")
    )


def search(
    index: LexicalIndex, queries: DataFrame, id_col: str, text_col: str, k: int, folder: str
) -> DataFrame:
    """The `k` highest-scoring documents for each query, fewer if not as many score
    above 0: query_id, rank (from 1), doc_id, score. Equal scores are ranked by
    ascending document id, null last.

    A term's weight falls with the number of documents that hold it; its
    occurrences in a document count less the more there are and the longer the
    document is. Queries that share an id are one query with the terms of all;
    those without a term in any document find nothing. `folder` takes the results
    of each block of queries.
    """
    own = queries.select(F.col(id_col).alias("query_id"), F.explode(query_terms(F.col(text_col))).alias("term"))
    own = materialize(own.distinct(), f"{folder}/terms")
    holding = (
        index.postings.join(own.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("documents").alias("holding"))
    )
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("holding") + 1)))
    weighted = materialize(
        own.join(holding, "term")
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("holding", "term", weight.alias("weight"))).alias("terms")),
        f"{folder}/queries",
    )
    spark = queries.sparkSession
    id_type = own.schema["query_id"].dataType
    names = StructType([StructField("number", IntegerType()), StructField("query_id", id_type)])
    parts = []
    for number, block in enumerate(_blocks(weighted, BLOCK_TERMS)):
        ids = spark.createDataFrame([(n, row["query_id"]) for n, row in enumerate(block)], names)
        found = _search_block(index, block, k).join(F.broadcast(ids), "number").drop("number")
        parts.append(f"{folder}/found-{number}")
        found.write.parquet(parts[-1])
    if not parts:
        doc_type = index.postings.schema["ids"].dataType.elementType.simpleString()
        return spark.createDataFrame([], f"query_id {id_type.simpleString()}, rank int, doc_id {doc_type}, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = spark.read.parquet(*parts).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
