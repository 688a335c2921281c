"""SentencePiece encoding and decoding by a streaming Viterbi search.

A text is cut into the vocabulary's pieces so that the sum of their scores is
largest, as SentencePiece's unigram models do. The search keeps best paths for
the positions that a piece can still reach, a window as long as the longest
piece. Whenever all their paths go back through one boundary, everything before
it is settled and its ids are given out, so a text of any length needs little
memory. A character without a piece becomes its UTF-8 bytes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.words import slices

SPACE = "▁"
# Below the lowest score, for a character without a piece.
UNKNOWN_PENALTY = 10.0
# Stretches between spaces whose ids a worker remembers, and their length at most.
KNOWN = 500_000
KNOWN_CHARS = 64


class PieceModel:
    """Pieces and scores of a SentencePiece model file, and its normalisation."""

    def __init__(self, path: str):
        self.path = path
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        p = self.processor
        normal = [
            i for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))
        ]
        self.score = {p.id_to_piece(i): (p.get_score(i), i) for i in normal}
        self.text = {i: piece for piece, (_, i) in self.score.items()}
        self.byte = {i: b for b in range(256) if p.is_byte(i := p.piece_to_id(f"<0x{b:02X}>"))}
        self.byte_id = {b: i for i, b in self.byte.items()}
        # What each id stands for; nothing for control ids.
        self.raw = [
            bytes([self.byte[i]]) if i in self.byte else self.text.get(i, "").encode()
            for i in range(p.get_piece_size())
        ]
        self.unknown = min((s for s, _ in self.score.values()), default=0.0) - UNKNOWN_PENALTY
        self.window = max(map(len, self.score), default=1)
        # Every beginning of a piece; None for those that are not pieces.
        self.begun: dict[str, tuple[float, int] | None] = {
            piece[:n]: None for piece in self.score for n in range(1, len(piece))
        }
        self.begun.update(self.score)
        # Where no piece goes on after a space behind other text, all paths meet there.
        inside = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.score)
        self.stretch = re.compile("(?s).+" if inside else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return shared_model, (self.path,)

    def search(self, line: str) -> Iterator[list[int]]:
        """Ids of normalised text, in parts that are given out once settled."""
        best, back, settled = {0: 0.0}, {}, 0
        begun, end = self.begun, len(line) + 1
        for start in range(len(line)):
            sofar = best.pop(start)
            for stop in range(start + 1, end):
                part = line[start:stop]
                if part not in begun:
                    break
                piece = begun[part]
                if piece is not None:
                    score = sofar + piece[0]
                    if stop not in best or score > best[stop]:
                        best[stop], back[stop] = score, (start, piece[1])
            if line[start] not in self.score:
                score = sofar + self.unknown
                if start + 1 not in best or score > best[start + 1]:
                    best[start + 1], back[start + 1] = score, (start, None)
            if start - settled >= 4 * self.window:
                meeting = set(best)
                while len(meeting) > 1 and max(meeting) > settled:
                    last = max(meeting)
                    meeting.remove(last)
                    meeting.add(back[last][0])
                boundary = meeting.pop()
                if boundary > settled:
                    yield self._path(line, back, settled, boundary)
                    back = {k: v for k, v in back.items() if k > boundary}
                    settled = boundary
        yield self._path(line, back, settled, len(line))

    def _path(self, line: str, back: dict, start: int, stop: int) -> list[int]:
        ids: list[int] = []
        while stop > start:
            before, piece = back[stop]
            if piece is None:
                raw = line[before:stop].encode("utf-8", "surrogatepass")
                ids += [self.byte_id.get(b, self.processor.unk_id()) for b in reversed(raw)]
            else:
                ids.append(piece)
            stop = before
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        out = []
        for stretch in self.stretch.findall(self.processor.normalize(text)):
            ids = self.known.get(stretch)
            if ids is None:
                ids = b"".join(np.array(part, "<u4").tobytes() for part in self.search(stretch))
                if len(stretch) <= KNOWN_CHARS:
                    if len(self.known) >= KNOWN:
                        # Frequent stretches were met first.
                        self.known = dict(islice(self.known.items(), KNOWN // 2))
                    self.known[stretch] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids: pieces joined, bytes put together, the space that
        encoding puts in front taken off. Ids that the model does not have are an error."""
        known = np.frombuffer(ids, "<u4")
        if known.size and known.max() >= len(self.raw):
            raise ValueError(f"id {known.max()} is not among the model's {len(self.raw)} pieces")
        text = b"".join(map(self.raw.__getitem__, known.tolist())).decode("utf-8", "replace").replace(SPACE, " ")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def shared_model(path: str) -> PieceModel:
    """One model per process: the tasks that a Python worker runs one after the
    other load the file once and share the known stretches."""
    return PieceModel(path)


def encode(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """Id and `ids` (little-endian unsigned 32-bit integers) of every text; none for a
    null or empty text. An empty table gives an empty result."""
    model = PieceModel(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = [model.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(b"").alias("ids")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def with_decoded(tokens: DataFrame, ids_col: str, path: str, name: str = "decoded") -> DataFrame:
    """`tokens` with the text of the ids in column `name`; empty for null ids."""
    model = PieceModel(path)
    decode = F.pandas_udf(lambda ids: pd.Series([model.decode(bytes(i or b"")) for i in ids], dtype=object), "string")
    return tokens.withColumn(name, decode(F.col(ids_col)))
