"""Training sequences of related texts, by lexical retrieval.

Texts are tokenised once and put in an order in which texts of like weighted
terms are near each other; the ordered corpus is cut into shards. Each
shard has a BM25 inverted index with document frequencies of the whole corpus:
a seed text asks it for the most similar unused texts, which fill the seed's
window one after the other. The text that no longer fits is cut, and its rest
is the seed of the next window, so windows are full. What is left at the end of
a task is cut into sequences whose lengths are powers of two, without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.tokens import TextEncoder, shared_encoder
from shelfstar.llm.topics import K1, B, TopicOrder
from shelfstar.llm.words import slices
from shelfstar.sources.storage import materialize

# Ids in one shard of the index, about; one longer text is a shard of its own.
SHARD_TOKENS = 2 << 20
# Terms in at least one of so many texts of a shard have a weight for every text.
FREQUENT = 8
# Texts that the order is made from, about, and how many ids of each at most.
SAMPLE_TEXTS, SAMPLE_IDS = 8192, 4096

_PIECE = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
PIECES = ", ".join(f"{c} long" for c in _PIECE[:-1]) + ", ids binary"


def _ids(raw: pa.Buffer | bytes, kind: str) -> np.ndarray:
    """Stored ids in 32 bits, which sort faster than 16."""
    return np.frombuffer(raw, kind).astype("<u4", copy=False)


def _tokens(docs: DataFrame, id_col: str, text_col: str, encoder: TextEncoder, end_id: int, kind: str) -> DataFrame:
    """id and ids (integers of `kind`, the end id last)."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = encoder.encode(batch.column("text").to_pylist())
            raw = [np.frombuffer(ids + end, "<u4").astype(kind).tobytes() for ids in found]
            yield pa.record_batch([batch.column("id"), pa.array(raw, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, ids binary")


def by_topic(tokens: DataFrame, kind: str, idf: np.ndarray, n_docs: int, mean_length: float) -> DataFrame:
    """`tokens` with their place among all texts: columns leaf and along."""
    sample = tokens.sample(min(1.0, SAMPLE_TEXTS / max(n_docs, 1)), seed=0)
    sample = sample.select(F.substring("ids", 1, np.dtype(kind).itemsize * SAMPLE_IDS).alias("ids")).toArrow().column("ids")
    order = TopicOrder.fit([_ids(raw.as_buffer(), kind) for raw in sample], idf, mean_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [_ids(raw.as_buffer(), kind) for raw in batch.column("ids")]
            places = map(pa.array, order.places(texts))
            yield pa.record_batch([batch.column("id"), batch.column("ids"), *places], ["id", "ids", "leaf", "along"])

    return tokens.mapInArrow(run, "id long, ids binary, leaf int, along float")


def document_frequencies(tokens: DataFrame, kind: str, size: int) -> tuple[np.ndarray, int, int]:
    """In how many rows of `tokens` each id below `size` occurs, the number of
    rows and the number of ids. Only one count per id of the vocabulary reaches
    the driver, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, total = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for raw in batch.column("ids"):
                ids = _ids(raw.as_buffer(), kind)
                found[np.unique(ids)] += 1
                docs, total = docs + 1, total + len(ids)
        seen = np.flatnonzero(found)
        yield pa.record_batch(
            [pa.array(np.r_[seen, -1, -2]), pa.array(np.r_[found[seen], docs, total])], ["id", "n"]
        )

    sums = dict(tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").sum("n").collect())
    frequency = np.zeros(size, np.int64)
    for token, n in sums.items():
        if token >= 0:
            frequency[token] = n
    return frequency, sums.get(-1, 0), sums.get(-2, 0)


class ShardIndex:
    """BM25 inverted index of some texts, given as arrays of token ids."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # The end id is in every text and says nothing; it sorts with the rest.
        pair, count = np.unique(
            np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths),
            return_counts=True,
        )
        term, self.doc = pair // len(texts), (pair % len(texts)).astype(np.int32)
        norm = K1 * (1 - B + B * lengths[self.doc] / mean_length)
        self.weight = idf[term] * count * (K1 + 1) / (count + norm)
        self.first = np.searchsorted(term, np.arange(len(idf) + 1))
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms, self.own = term[by_doc], np.searchsorted(self.doc[by_doc], np.arange(len(texts) + 1))
        self.size = len(texts)
        # Rows of weights add up faster than long lists of texts.
        often = np.flatnonzero(np.diff(self.first) * FREQUENT >= len(texts))
        self.row = np.full(len(idf), -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), len(texts)), np.float32)
        inside = self.row[term] >= 0
        self.rows[self.row[term[inside]], self.doc[inside]] = self.weight[inside]

    def neighbours(self, seed: int) -> np.ndarray:
        """Texts that share a term with the seed, best first by all its terms."""
        query = self.terms[self.own[seed] : self.own[seed + 1]]
        row = self.row[query]
        score = self.rows[row[row >= 0]].sum(0)
        postings = [slice(self.first[t], self.first[t + 1]) for t in query[row < 0].tolist()]
        if postings:
            score += np.bincount(
                np.concatenate([self.doc[p] for p in postings]),
                np.concatenate([self.weight[p] for p in postings]),
                self.size,
            )
        found = np.flatnonzero(score > 0)
        return found[np.argsort(-score[found], kind="stable")]


def packing_order(index: ShardIndex, lengths: np.ndarray, room: int, window: int) -> Iterator[int]:
    """Every text of a shard once. A seed is followed by its unused neighbours,
    best first, until the window is full; the text that was cut there is the
    next seed. When a seed has no neighbour left, the next unused text is one.
    `room` is what the open window has left."""
    unused = np.ones(len(lengths), bool)
    neighbours: Iterator[int] = iter(())
    following = iter(range(len(lengths)))
    for _ in range(len(lengths)):
        text = next((k for k in neighbours if unused[k]), None)
        is_seed = text is None
        if is_seed:
            text = next(k for k in following if unused[k])
        unused[text] = False
        yield text
        room -= int(lengths[text])
        if is_seed or room <= 0:
            neighbours = iter(index.neighbours(text).tolist())
        if room <= 0:
            room = window - -room % window


def pack(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, folder: str, window: int = 4096
) -> DataFrame:
    """Pieces of texts in sequences of `window` ids: id, start (position of the
    piece in its text), length, doc_tokens, sequence_id, offset (position in the
    sequence) and ids (little-endian unsigned 32-bit integers).

    Every id of every text lies in exactly one piece. Sequences are full, but
    for at most one per power of two below `window` and task, whose length is
    that power. Null and empty texts consist of the end id. Ids are longs; repeated
    rows and rows without an id are packed like any other.
    """
    encoder = TextEncoder(tokenizer)
    size = max(len(encoder.ends), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"  # of ids between the steps
    tokens = materialize(_tokens(docs, id_col, text_col, encoder, end_id, kind), f"{folder}/tokens")
    frequency, n_docs, n_tokens = document_frequencies(tokens, kind, size)
    idf = np.log(1 + (n_docs - frequency + 0.5) / (frequency + 0.5))
    mean_length = n_tokens / max(n_docs, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 32, 0
        last: list[tuple] = []  # pieces of the open sequence
        # Workers that encoded texts before make room for the index.
        shared_encoder.cache_clear()

        for ids, texts in _shards(batches, kind):
            index = ShardIndex(texts, idf, mean_length)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            rows = []
            for k in packing_order(index, lengths, window - used, window):
                start = 0
                while start < len(texts[k]):
                    length = min(len(texts[k]) - start, window - used)
                    last.append((ids[k], start, length, len(texts[k]), sequence, used, texts[k][start : start + length].tobytes()))
                    start, used = start + length, used + length
                    if used == window:
                        rows += last
                        last, used, sequence = [], 0, sequence + 1
            yield _batch(rows)
        yield _batch(_powers_of_two(last, used))

    # The id comes last, so that many copies of one text are dealt over tasks.
    order = ["leaf", "along", F.xxhash64("ids"), "id"]
    ordered = by_topic(tokens, kind, idf, n_docs, mean_length).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("id", "ids").mapInArrow(run, PIECES).withColumnRenamed("id", id_col)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    types = [*[pa.int64()] * 6, pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], _PIECE)


def _shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Runs of sorted texts with about SHARD_TOKENS ids together."""
    ids, texts, held = [], [], 0
    for batch in slices(batches, "ids"):
        for key, raw in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
            ids.append(key)
            texts.append(_ids(raw, kind))
            held += len(texts[-1])
            if held >= SHARD_TOKENS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if texts:
        yield ids, texts


def _powers_of_two(pieces: list[tuple], total: int) -> list[tuple]:
    """An unfinished sequence cut into sequences whose lengths are its binary digits."""
    out, sequence, used, room = [], pieces[0][4] if pieces else 0, 0, 0
    room = 1 << total.bit_length() - 1 if total else 0
    for key, start, length, whole, _, _, raw in pieces:
        done = 0
        while done < length:
            take = min(length - done, room - used)
            out.append((key, start + done, take, whole, sequence, used, raw[4 * done : 4 * (done + take)]))
            done, used = done + take, used + take
            if used == room:
                total -= room
                sequence, used, room = sequence + 1, 0, 1 << total.bit_length() - 1 if total else 0
    return out
