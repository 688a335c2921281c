"""Chat conversations as token ids with a loss mask.

A turn is `<|im_start|>role<|im_sep|>text<|im_end|>`. Roles and texts are encoded
by themselves and the three marks are spliced in as reserved ids above the
tokenizer's own, so no text can produce one. What looks like a control string in a
role or text is escaped: `<|` becomes `<\\|`, and one more backslash is added where
there are some already, which reading undoes. The ids of assistant texts, and
nothing else, are under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstar.llm.words import slices

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"
# A conversation with more bytes of text than this takes several rows.
ROW_BYTES = 16 << 20


def escape(text: str) -> str:
    """`text` without any `<|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    """A tokenizer that must give back every text as it was."""
    tokenizer = Tokenizer.from_file(path)
    # Its own special tokens are ordinary text when they occur in one.
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has."""
    ids = [e.ids for e in tokenizer.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)]
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for own in ids for i in own), "<u4", size.sum()), size


def assemble(tokenizer: Tokenizer, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns in a row, their loss mask (0 or 1), and where each turn ends."""
    kinds = {role: number for number, role in enumerate(dict.fromkeys(roles))}
    role_ids, role_size = _encode(tokenizer, list(kinds))
    role_first = np.cumsum(role_size) - role_size
    role = np.fromiter(map(kinds.get, roles), np.int64, len(roles))
    text_ids, text_size = _encode(tokenizer, texts)
    size = role_size[role]
    ends = np.cumsum(size + text_size + len(MARKS))
    text_end = ends - 1
    text_start = text_end - text_size
    begin = text_start - size - 2
    start_id, sep_id, end_id = _reserved(tokenizer)
    ids = np.empty(ends[-1] if len(ends) else 0, "<u4")
    change = np.zeros(len(ids) + 1, np.int8)
    learned = np.array(roles, object) == LEARNED_ROLE
    np.add.at(change, text_start[learned], 1)
    np.add.at(change, text_end[learned], -1)
    ids[begin], ids[text_start - 1], ids[text_end] = start_id, sep_id, end_id
    ids[_runs(begin + 1, size)] = role_ids[_runs(role_first[role], size)]
    ids[_runs(text_start, text_size)] = text_ids
    return ids, np.cumsum(change[:-1], dtype=np.int8).astype(np.uint8), ends


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run."""
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(sizes.sum())


def _reserved(tokenizer: Tokenizer) -> tuple[int, int, int]:
    top = tokenizer.get_vocab_size(with_added_tokens=True)
    return top, top + 1, top + 2


def _starts(table: pa.Table) -> np.ndarray:
    """The rows where a conversation begins."""
    ids = table["conversation"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(ids, prepend=-1))


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted turns in tables that end with the end of a conversation, unless it
    has more than ROW_BYTES."""
    held = []
    for batch in slices(batches, "text"):
        table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
        last = int(_starts(table)[-1])
        cut = last if table[last:].nbytes <= ROW_BYTES else len(table)
        if cut:
            yield table[:cut]
        held = [table[cut:]] if cut < len(table) else []
    yield from held


def _pieces(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of an array, up to each of `ends`, as binary values."""
    offsets = np.r_[0, ends].astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def format_chats(
    turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, tokenizer_file: str
) -> DataFrame:
    """Every conversation as token ids: `id_col`, part, n_turns, ids (little-endian
    unsigned 32-bit) and loss (one byte per id, 1 where the id is learned).

    Turns are ordered by `turn_col`, null first, then by role and text. Null roles
    and texts are empty; turns without an id are one conversation; repeated rows
    are turns of their own; an empty table gives an empty result. A conversation is
    one row, part 0; only one with more than ROW_BYTES of text goes on in the next
    rows. The rows of a conversation follow each other in one partition.
    """
    rows = turns.select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        before, part = [], 0
        for table in _tables(batches):
            starts = _starts(table)
            ids, loss, ends = assemble(tokenizer, table["role"].to_pylist(), table["text"].to_pylist())
            stops = np.r_[starts[1:], len(table)]
            parts = np.zeros(len(starts), np.int32)
            conversations = table["conversation"].combine_chunks().take(pa.array(starts))
            if before == [conversations[0].as_py()]:
                parts[0] = part + 1
            before, part = [conversations[-1].as_py()], parts[-1]
            last = ends[stops - 1]
            yield pa.RecordBatch.from_arrays(
                [conversations, pa.array(parts), pa.array(stops - starts), _pieces(ids, last), _pieces(loss, last)],
                [id_col, "part", "n_turns", "ids", "loss"],
            )

    id_type = rows.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(encode, f"`{id_col}` {id_type}, part int, n_turns long, ids binary, loss binary")


def _read(tokenizer: Tokenizer, ids: np.ndarray, loss: np.ndarray) -> tuple[list[str], ...]:
    """Role, text, text under the loss mask, and text as formatted, of each turn."""
    marks = np.array(_reserved(tokenizer))
    starts, seps, ends = (np.flatnonzero(ids == mark).tolist() for mark in marks)
    plain, learned = ids.tolist(), np.flatnonzero(loss)
    cuts = np.searchsorted(learned, np.r_[starts, len(ids)]).tolist()
    runs = [plain[a + 1 : b] for a, b in zip(starts, seps)] + [plain[b + 1 : c] for b, c in zip(seps, ends)]
    odd = {}
    for k, (b, c) in enumerate(zip(seps, ends)):
        own = learned[cuts[k] : cuts[k + 1]]
        if len(own) and (own[0] != b + 1 or own[-1] != c - 1 or len(own) != c - b - 1):
            odd[k] = len(runs)
            runs.append(ids[own].tolist())
    found = tokenizer.decode_batch(runs, skip_special_tokens=False)
    n = len(starts)
    roles, texts = found[:n], found[n : 2 * n]
    masked = [found[odd[k]] if k in odd else t if cuts[k + 1] > cuts[k] else "" for k, t in enumerate(texts)]
    whole = [MARKS[0] + r + MARKS[1] + t + MARKS[2] for r, t in zip(roles, texts)]
    return [unescape(r) for r in roles], [unescape(t) for t in texts], [unescape(t) for t in masked], whole


def read_chats(chats: DataFrame, id_col: str, tokenizer_file: str) -> DataFrame:
    """The turns that formatted conversations hold, in order: `id_col`, role, text,
    learned (the text under the loss mask) and formatted (the turn with its marks
    and escapes). Rows stay in their partitions and in order."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in slices(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            loss = np.frombuffer(b"".join(batch.column("loss").to_pylist()), np.uint8)
            row = np.repeat(np.arange(batch.num_rows), batch.column("n_turns").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(row)), *map(pa.array, _read(tokenizer, ids, loss))],
                [id_col, "role", "text", "learned", "formatted"],
            )

    id_type = chats.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, role string, text string, learned string, formatted string"
    return chats.select(id_col, "n_turns", "ids", "loss").mapInArrow(decode, schema)


def chat_digests(turns: DataFrame, id_col: str) -> DataFrame:
    """One row per conversation of the turns that `read_chats` gives: `id_col`,
    n_turns, turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (the text under the loss mask) and formatted_chars.
    Turns are digested one by one, however long a conversation is."""
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = [], None
        for batch in batches:
            done = []
            ids = batch.column(id_col)
            for own, role, text, learned, formatted in zip(*(c.to_pylist() for c in batch.columns)):
                if current != [own]:
                    if current:
                        done.append((*current, *sums.values()))
                    current, sums = [own], _Sums()
                sums.add(role, text, learned, formatted)
            yield _digest_rows(done, ids.type)
        if current:
            yield _digest_rows([(*current, *sums.values())], ids.type)

    def _digest_rows(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 6
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [id_col, *names])

    id_type = turns.schema[id_col].dataType.simpleString()
    return turns.mapInArrow(
        digest,
        f"`{id_col}` {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


class _Sums:
    """Digests and lengths of the turns of one conversation so far."""

    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n = self.learned_chars = self.chars = 0

    def add(self, role: str, text: str, learned: str, formatted: str) -> None:
        self.turns.update(f"{role}\n{text}\n".encode())
        self.learned.update(learned.encode())
        self.n += 1
        self.learned_chars += len(learned)
        self.chars += len(formatted)

    def values(self) -> tuple:
        return self.n, self.turns.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars
