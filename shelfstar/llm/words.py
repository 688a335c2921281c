"""Words of whole texts, in Arrow batches of bounded size.

A word is a run of anything but the ASCII white space characters (space and
0x09-0x0D); the letters A-Z are lower-cased and nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes; a longer text is a
# slice of its own.
SLICE_BYTES = 4 << 20


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose `column` holds about `limit` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False
        )
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + limit, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def words(text: str | None) -> list[bytes]:
    """The words of a text; a null text has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def coded_words(texts: list[str | None], end: bytes | None = None):
    """The words of all texts as (distinct words, code of each word, number of
    words of each text); `end`, when given, follows the words of every text."""
    raw = pa.array([(t or "").encode("utf-8", "surrogatepass") for t in texts], pa.large_binary())
    split = pc.ascii_split_whitespace(pc.ascii_lower(raw.view(pa.large_string())))
    flat, bounds = split.flatten(), split.offsets.to_numpy()
    # White space at an edge of a text leaves an empty string there.
    full = pc.binary_length(flat).to_numpy() > 0
    counts = np.diff(np.r_[0, np.cumsum(full)][bounds])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy()
    if end is not None and len(texts):
        counts += 1
        inner = np.ones(len(codes) + len(texts), bool)
        inner[np.cumsum(counts) - 1] = False
        with_ends = np.full(len(inner), len(distinct), codes.dtype)
        with_ends[inner] = codes
        distinct, codes = [*distinct, end], with_ends
    return distinct, codes, counts
