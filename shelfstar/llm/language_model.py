"""Scores of texts under an n-gram model of the corpus.

The model is a trie in files on shared storage. A node is a run of words seen
in training. Per level it has the monotone positions of the nodes' first
successors (Elias-Fano), the successors' word numbers, sorted within their
context and packed, and two quantised numbers: the discounted share of the
context's uses that the word has, and the share left for shorter contexts.
Workers map the files and read what a text needs: a context gives the range of
its successors, in which a binary search finds the word.

Probabilities are smoothed by interpolated absolute discounting; single words
have (count + 1) / (tokens + distinct words + 1). Everything the model holds is
counted over all training texts, in tasks that each write one shard. A shard has the
runs that begin with a range of words; what follows a frequent word is divided over
several shards by ranges of the next word.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.elias_fano import EliasFano, PackedInts
from shelfstar.llm.files import flat_array, open_store
from shelfstar.llm.words import coded_words, slices
from shelfstar.sources.storage import materialize

END = b"\n"  # ends every text; white space, so not a word
DISCOUNT = 0.75
# Training tokens per shard of the trie, about.
SHARD_TOKENS = 4 << 20
# Shares are stored as multiples of -1/QUANTUM in log10.
QUANTUM = 4096
NOTHING = np.uint16(65535)


def _hashes(distinct: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)


def _quantise(share: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = np.rint(-np.log10(share) * QUANTUM)
    return np.minimum(steps, NOTHING).astype("<u2")


def _shares(steps: np.ndarray) -> np.ndarray:
    return np.where(steps == NOTHING, 0.0, 10.0 ** (-steps.astype(np.float64) / QUANTUM))


@dataclass
class Vocabulary:
    """Words of the training texts by hash, in files sorted by it; a word's
    number is its position over all files. Two words with the same 64-bit hash
    count as one."""

    parts: list[tuple[str, int, int]]  # path, first hash, number of the first word
    words: int
    tokens: int
    texts: int
    # Numbers and counts of the words with more than `frequent` uses; there are at
    # most tokens / frequent of them.
    frequent: dict[int, int]

    @classmethod
    def build(cls, docs: DataFrame, text_col: str, folder: str, frequent: int) -> Vocabulary:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                distinct, codes, _ = coded_words(batch.column("text").to_pylist(), END)
                counts = np.bincount(codes, minlength=len(distinct))
                yield pa.record_batch([pa.array(_hashes(distinct)), pa.array(counts)], ["word", "n"])

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = list(batches)
            if sum(b.num_rows for b in held):
                table = pa.Table.from_batches(held)
                words, counts = (table.column(c).to_numpy().astype("<i8") for c in ("word", "n"))
                store, path = open_store(folder)
                store.create_dir(path)
                name = f"words-{uuid.uuid4().hex}"
                with store.open_output_stream(f"{path}/{name}") as file:
                    file.write(np.concatenate([words, counts]).tobytes())
                yield pa.record_batch(
                    [[f"{folder}/{name}"], [int(words[0])], [len(words)], [int(counts.sum())]],
                    ["path", "first", "words", "tokens"],
                )

        counted = materialize(
            docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")),
            f"{folder}/counts",
        )
        files = materialize(
            counted.repartitionByRange("word").sortWithinPartitions("word")
            .mapInArrow(write, "path string, first long, words long, tokens long"),
            f"{folder}/words",
        )
        parts, words, tokens = [], 0, 0
        for row in sorted(files.collect(), key=lambda r: r["first"]):
            parts.append((row["path"], row["first"], words))
            words, tokens = words + row["words"], tokens + row["tokens"]
        built = cls(parts, words, tokens, 0, {})
        end = _hashes([END])
        built.texts = int(built.find_hashes(end)[1][0])
        often = [r["word"] for r in counted.where((F.col("n") > frequent) & (F.col("word") != int(end[0]))).collect()]
        number, count = built.find_hashes(np.array(often, np.int64))
        built.frequent = dict(zip(number.tolist(), count.tolist()))
        return built

    def find(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unseen) and count of each word."""
        return self.find_hashes(_hashes(distinct))

    def find_hashes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes)
        wanted = hashes[order]
        number, count = np.full(len(wanted), -1), np.zeros(len(wanted), np.int64)
        cuts = [*np.searchsorted(wanted, [p[1] for p in self.parts[1:]]).tolist(), len(wanted)]
        start = 0
        for (path, _, base), stop in zip(self.parts, cuts):
            if stop > start:
                both = flat_array(path, "<i8")
                words, counts = both[: len(both) // 2], both[len(both) // 2 :]
                at = np.minimum(np.searchsorted(words, wanted[start:stop]), len(words) - 1)
                known = words[at] == wanted[start:stop]
                number[start:stop] = np.where(known, at + base, -1)
                count[start:stop] = np.where(known, counts[at], 0)
            start = stop
        out = np.empty((2, len(wanted)), np.int64)
        out[:, order] = number, count
        return out[0], out[1]


def _runs(codes: np.ndarray, counts: np.ndarray, number: np.ndarray, start: int, order: int) -> np.ndarray:
    """Runs of `order` words, one that starts at each word of each text and one
    at the start mark before it; -1 behind the end."""
    total = len(codes) + len(counts)
    line = np.full(total + order, -1)
    first = np.cumsum(counts + 1) - counts - 1
    inner = np.ones(total, bool)
    inner[first] = False
    line[:total][inner] = number[codes]
    line[first] = start
    text = np.repeat(np.arange(len(counts)), counts + 1)
    runs = np.empty((order, total), np.int64)
    for k in range(order):
        runs[k] = line[k : k + total]
        runs[k, : total - k][text[k:] != text[: total - k]] = -1
        runs[k, total - k :] = -1
    return runs


def _collapse(runs: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, with the sums of their counts (one each if not given)."""
    if not runs.shape[1]:
        return runs, np.zeros(0, np.int64)
    bits = [int(row.max() + 1).bit_length() for row in runs]
    if sum(bits) < 64:  # one number for a whole run sorts fast
        key = np.zeros(runs.shape[1], np.int64)
        for row, size in zip(runs, bits):
            key <<= size
            key += row
            key += 1
        if counts is None:
            key.sort()
        else:
            order = np.argsort(key)
            key, counts = key[order], counts[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        key = key[first]
        distinct = np.empty((len(runs), len(first)), runs.dtype)
        for k in range(len(runs) - 1, -1, -1):
            distinct[k] = (key & (1 << bits[k]) - 1) - 1
            key >>= bits[k]
    else:
        order = np.lexsort(runs[::-1])
        runs, counts = runs[:, order], None if counts is None else counts[order]
        first = np.flatnonzero(np.r_[True, (runs[:, 1:] != runs[:, :-1]).any(0)])
        distinct = runs[:, first]
    total = runs.shape[1]
    return distinct, np.diff(first, append=total) if counts is None else np.add.reduceat(counts, first, dtype=np.int64)


def _build_shard(
    runs: np.ndarray, counts: np.ndarray, low: int, high: int, uses_of_first: int | None
) -> tuple[bytes, dict]:
    """The arrays of a shard in one block of bytes, and where each lies. `runs`
    are distinct and in order; their first words have numbers from `low` to
    below `high`. If other shards have runs of its only first word, too,
    `uses_of_first` says how many there are in all."""
    arrays: dict[str, np.ndarray] = {}
    about = {"low": low}
    # Nodes of the level above: every number in the range, seen or not.
    parent, parents = runs[0] - low, high - low
    for level in range(1, len(runs)):
        real = runs[level] >= 0
        runs, counts, parent = runs[:, real], counts[real], parent[real]
        new = np.r_[True, (parent[1:] != parent[:-1]) | (runs[level, 1:] != runs[level, :-1])][: len(parent)]
        first = np.flatnonzero(new)
        uses = np.add.reduceat(counts, first) if len(first) else counts[:0]
        above = parent[first]
        successors = np.bincount(above, minlength=parents)
        total = np.bincount(above, uses, parents)
        if level == 1 and uses_of_first is not None:
            total[:], about["successors"] = uses_of_first, len(first)
        first_child = np.r_[0, np.cumsum(successors)]
        low_bits, unary, ones, about[f"bits{level}"] = EliasFano.encode(first_child)
        arrays |= {f"low{level}": low_bits, f"unary{level}": unary, f"ones{level}": ones}
        words = runs[level, first]
        about[f"word_bits{level}"] = max(int(words.max(initial=1)), 1).bit_length()
        arrays[f"words{level}"] = PackedInts.pack(words, about[f"word_bits{level}"])
        arrays[f"share{level}"] = _quantise((uses - DISCOUNT) / total[above])
        arrays[f"left{level}"] = _quantise(
            np.where(successors > 0, DISCOUNT * successors / np.maximum(total, 1), 1.0)
        )
        parent, parents = np.cumsum(new) - 1, len(first)
    parts, size = [], 0
    for name, array in arrays.items():
        about[name] = [size, len(array), array.dtype.str]
        parts += [array.tobytes(), bytes(-array.nbytes % 8)]
        size += array.nbytes + len(parts[-1])
    return b"".join(parts), about


class Shard:
    """A mapped shard of the trie."""

    def __init__(self, path: str, about: dict):
        block = np.asarray(flat_array(path, "u1"))
        self.low, self.levels = about["low"], []
        level = 1
        while f"bits{level}" in about:
            part = {}
            for name in ("low", "unary", "ones", "words", "share", "left"):
                at, size, kind = about[f"{name}{level}"]
                part[name] = block[at : at + size * np.dtype(kind).itemsize].view(kind)
            first = EliasFano(part["low"], part["unary"], part["ones"], about[f"bits{level}"])
            words = PackedInts(part["words"], about[f"word_bits{level}"])
            self.levels.append((first, words, part["share"], part["left"]))
            level += 1
        if "left" in about:
            first, words, share, _ = self.levels[0]
            self.levels[0] = first, words, share, _quantise(np.array([about["left"]]))

    def score(
        self, level: int, node: np.ndarray, word: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each `word` after its context, given the one after the shorter
        context, and the node of the context with the word (-1 if never seen). Contexts
        are sorted nodes of the level above; at level 0, numbers of single words."""
        first, words, share, left = self.levels[level]
        new = np.r_[True, node[1:] != node[:-1]]
        own, at = node[new] - (0 if level else self.low), np.cumsum(new) - 1
        child = _successor(words, first[own][at], first[own + 1][at], word)
        out = _shares(left[own])[at] * shorter
        seen = np.flatnonzero(child >= 0)
        out[seen] += _shares(share[child[seen]])
        return out, child


def _successor(words: PackedInts, start: np.ndarray, stop: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where `wanted` is among the sorted words from `start` to before `stop`; -1 if nowhere."""
    # The last successor that is not above the wanted word, or the first one.
    last, at = start.copy(), np.flatnonzero(stop - start > 1)
    low, size, word = start[at], (stop - start)[at], wanted[at]
    while len(at):
        half = size >> 1
        middle = low + half
        np.copyto(low, middle, where=words[middle] <= word)
        size -= half
        more = size > 1
        if 4 * np.count_nonzero(more) < 3 * len(more):
            last[at] = low
            at, low, size, word = at[more], low[more], size[more], word[more]
    inside = np.flatnonzero(start < stop)
    found = np.full(len(start), -1)
    hit = inside[words[last[inside]] == wanted[inside]]
    found[hit] = last[hit]
    return found


@dataclass
class Places:
    """Which shard has a run, by its first two words: ranges of the first word, then
    for each frequent first word ranges of the second."""

    words: int
    ranges: int
    frequent: np.ndarray  # sorted numbers of the frequent first words
    uses: np.ndarray
    first_shard: np.ndarray  # of each frequent word, and the number of all shards

    @classmethod
    def plan(cls, vocabulary: Vocabulary, shard_tokens: int) -> Places:
        uses = dict(vocabulary.frequent)
        if vocabulary.texts > shard_tokens:  # the mark before the first word of a text
            uses[vocabulary.words] = vocabulary.texts
        frequent = np.array(sorted(uses), np.int64)
        count = np.array([uses[k] for k in frequent.tolist()], np.int64)
        ranges = -(-(vocabulary.tokens - int(count.sum())) // shard_tokens)
        ranges = max(ranges, 1)
        return cls(vocabulary.words, ranges, frequent, count, ranges + np.r_[0, np.cumsum(-(-count // shard_tokens))])

    def shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = first * self.ranges // (self.words + 1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, first), len(self.frequent) - 1)
            own = np.flatnonzero(self.frequent[at] == first)
            start, stop = self.first_shard[at[own]], self.first_shard[at[own] + 1]
            out[own] = start + np.maximum(second[own], 0) * (stop - start) // (self.words + 1)
        return out

    def first_words(self, shard: int) -> tuple[int, int, int | None]:
        """Range of the first words of a shard, and the uses of a frequent one."""
        if shard < self.ranges:
            low, high = (-(-k * (self.words + 1) // self.ranges) for k in (shard, shard + 1))
            return low, high, None
        at = int(np.searchsorted(self.first_shard, shard, "right")) - 1
        return int(self.frequent[at]), int(self.frequent[at]) + 1, int(self.uses[at])


@dataclass
class LanguageModel:
    """The vocabulary and the shards of the trie, in the order of `places`."""

    vocabulary: Vocabulary
    order: int
    places: Places
    shards: list[tuple[str, dict] | None]
    opened: dict[int, Shard] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "opened": {}}

    def _shard(self, number: int) -> Shard:
        if number not in self.opened:
            self.opened[number] = Shard(*self.shards[number])
        return self.opened[number]

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Per text: n_tokens (words and the end), n_known, base_score (log10 of
        the single words' probabilities) and score (log10 under the model)."""
        distinct, codes, counts = coded_words(texts, END)
        number, count = self.vocabulary.find(distinct)
        single = (count + 1) / (self.vocabulary.tokens + self.vocabulary.words + 1)
        first = np.cumsum(counts) - counts
        # The words with a start mark before each text, and where each of them is there.
        line = _runs(codes, counts, number, self.vocabulary.words, 1)[0]
        place = np.arange(len(codes)) + np.repeat(np.arange(1, len(counts) + 1), counts)
        chance, word = single[codes], number[codes]
        # Node and shard of the run that ends at each word and is as long as the context.
        node, shard = line, np.zeros(len(line), np.int64)
        for level in range(self.order - 1):
            own = np.flatnonzero(node[place - 1] >= 0)
            before = place[own] - 1
            part = shard[before] if level else self.places.shard(line[before], word[own])
            order = np.argsort(part << 40 | node[before])
            own, before, part = own[order], before[order], part[order]
            context, wanted, found, longer = node[before], word[own], np.full(len(own), -1), chance[own]
            cuts = np.searchsorted(part, np.arange(len(self.shards) + 1))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                if self.shards[k] is not None:
                    at = slice(cuts[k], cuts[k + 1])
                    longer[at], found[at] = self._shard(k).score(level, context[at], wanted[at], longer[at])
            chance[own] = longer
            node, shard = np.full(len(line), -1), np.zeros(len(line), np.int64)
            node[place[own]], shard[place[own]] = found, part
        return {
            "n_tokens": counts,
            "n_known": np.add.reduceat(count[codes] > 0, first, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(single)[codes], first),
            "score": np.add.reduceat(np.log10(chance), first),
        }


def train(docs: DataFrame, text_col: str, folder: str, order: int = 2, shard_tokens: int = SHARD_TOKENS) -> LanguageModel:
    """Count all runs of up to `order` words of `docs` and write the trie to `folder`.

    Null and empty texts consist of their end. Without any text every word has
    probability one."""
    vocabulary = Vocabulary.build(docs, text_col, f"{folder}/vocabulary", shard_tokens)
    places = Places.plan(vocabulary, shard_tokens)
    words, shards = vocabulary.words, int(places.first_shard[-1])
    kind = "<i4" if words < (1 << 31) - 1 else "<i8"  # of word numbers on their way to a shard

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            distinct, codes, counts = coded_words(batch.column("text").to_pylist(), END)
            runs = _runs(codes, counts, vocabulary.find(distinct)[0], words, order)
            runs, uses = _collapse(runs)
            shard = places.shard(runs[0], runs[1])
            if len(places.frequent):
                by_shard = np.argsort(shard, kind="stable")
                runs, uses, shard = runs[:, by_shard], uses[by_shard], shard[by_shard]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            own = np.flatnonzero(np.diff(cuts)).tolist()
            parts = [slice(cuts[k], cuts[k + 1]) for k in own]
            yield pa.record_batch(
                [
                    pa.array(own, pa.int32()),
                    pa.array([runs[:, p].astype(kind).tobytes() for p in parts], pa.binary()),
                    pa.array([uses[p].astype("<u4").tobytes() for p in parts], pa.binary()),
                ],
                ["shard", "runs", "uses"],
            )

    def build(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        runs = [np.frombuffer(x.as_buffer(), kind).reshape(order, -1) for x in table.column("runs")]
        uses = [np.frombuffer(x.as_buffer(), "<u4") for x in table.column("uses")]
        found = _collapse(np.concatenate(runs, axis=1), np.concatenate(uses))
        block, about = _build_shard(*found, *places.first_words(shard))
        store, path = open_store(folder)
        name = f"shard-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{path}/{name}") as file:
            file.write(block)
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"], "about": [json.dumps(about)]})

    runs = docs.select(F.col(text_col).alias("text")).mapInArrow(collect, "shard int, runs binary, uses binary")
    built = materialize(
        runs.groupBy("shard").applyInArrow(build, "shard int, path string, about string"), f"{folder}/shards"
    )
    found: list[tuple[str, dict] | None] = [None] * shards
    for row in built.collect():  # one row per shard
        found[row["shard"]] = row["path"], json.loads(row["about"])
    for start, stop, uses in zip(places.first_shard, places.first_shard[1:], places.uses):
        # What is left for shorter contexts depends on all successors of the word. A
        # range without any is like one whose successors were not asked for.
        parts = [part for part in found[start:stop] if part]
        left = DISCOUNT * sum(about["successors"] for _, about in parts) / uses
        found[start:stop] = [(path, {**about, "left": left}) for path, about in (p or parts[0] for p in found[start:stop])]
    return LanguageModel(vocabulary, order, places, found)


def scores(docs: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """One row per row of `docs`: its id, n_tokens, n_known, base_score and score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = model.score(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("id"), *map(pa.array, found.values())], ["id", *found])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = [F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")]
    schema = rows.select("id", *numbers, F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
