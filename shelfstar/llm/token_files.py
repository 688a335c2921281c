"""Token ids of a corpus as flat binary files, for readers that map them.

Documents are put in order of their id and split into parts. Each part is three
flat little-endian files: `.ids` (unsigned 16-bit integers if the vocabulary
fits, else 32-bit), `.offsets` (unsigned 64-bit; document k has the ids from
offset k to offset k + 1) and `.docs` (64-bit document ids). A table of the
parts holds their first position in the whole corpus, a running sum of the part
sizes. Tasks write under new names, and only parts in the table count, so a
task that runs twice does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.llm.files import flat_array, open_store
from shelfstar.llm.tokens import TextEncoder
from shelfstar.llm.words import slices
from shelfstar.sources.storage import materialize

# Stands for a null document id in the `.docs` files.
NO_ID = np.iinfo(np.int64).min
# Token ids read from a mapped file at a time.
READ_IDS = 4 << 20

PARTS = "part string, first_id long, docs long, tokens long, width int"


def write_token_files(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, folder: str
) -> DataFrame:
    """Write the ids of every text, each followed by `end_id`, and return the
    table of parts: part (path without ending), first_id, docs, tokens, width
    (bytes per id) and base (ids in all parts before it).

    Null and empty texts consist of the end id; null document ids come first;
    rows with the same id keep one place each. An empty table has no parts.
    """
    encoder = TextEncoder(tokenizer)
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        part, offsets, ids = f"part-{uuid.uuid4().hex}", [0], []
        out = None
        for batch in slices(batches, "text"):
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{part}.ids")
            for raw in encoder.encode(batch.column("text").to_pylist()):
                own = np.frombuffer(raw + end, "<u4")
                out.write(own.astype(f"<u{width}").tobytes())
                offsets.append(offsets[-1] + len(own))
            ids.append(batch.column("id").fill_null(NO_ID).to_numpy())
        if out is not None:
            out.close()
            keys = np.concatenate(ids).astype("<i8")
            for ending, array in (("offsets", np.array(offsets, "<u8")), ("docs", keys)):
                with store.open_output_stream(f"{path}/{part}.{ending}") as file:
                    file.write(array.tobytes())
            first = None if keys[0] == NO_ID else int(keys[0])
            yield pa.RecordBatch.from_pylist(
                [{"part": f"{folder}/{part}", "first_id": first, "docs": len(keys), "tokens": offsets[-1], "width": width}],
                pa.schema([("part", pa.string()), ("first_id", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]),
            )

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    parts = materialize(ordered.mapInArrow(write, PARTS), f"{folder}/parts")
    # One row per part, in one window: as many rows as there were tasks.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long"))),
        f"{folder}/bases",
    )


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32, the checksum of its ids as little-endian
    unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = flat_array(f"{part['part']}.ids", f"<u{part['width']}")
                offsets = flat_array(f"{part['part']}.offsets", "<u8").astype(np.int64)
                keys = flat_array(f"{part['part']}.docs", "<i8")
                for k in range(0, len(keys), 10_000):
                    own, at = keys[k : k + 10_000], offsets[k : k + 10_001]
                    sums = [_checksum(ids, a, b) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    yield pa.record_batch(
                        [
                            pa.array(own, mask=own == NO_ID),
                            pa.array(at[:-1] + part["base"]),
                            pa.array(np.diff(at)),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    one_each = parts.repartitionByRange(max(parts.count(), 1), "base")
    return one_each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksum(ids: np.ndarray, start: int, stop: int) -> int:
    total = 0
    for k in range(start, stop, READ_IDS):
        total = zlib.crc32(ids[k : min(k + READ_IDS, stop)].astype("<u4").tobytes(), total)
    return total
