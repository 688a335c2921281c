"""Near-duplicate texts by SimHash fingerprints.

A text's words are taken as overlapping shingles; bit i of the fingerprint is
set when it is set in more than half of the shingles' hashes. Two fingerprints
link when few bits differ, and linked texts form a group.

The search is exact. Fingerprints that differ in at most d bits agree on one of
any d + 1 blocks of bits, so each is sent to one group per block, where a
Gray-order hierarchical index (`gray_index`) finds the links. A group that is
too large for one task is divided again by blocks of its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.components import connected_components
from shelfstar.llm.gray_index import GrayIndex, gray_rank
from shelfstar.llm.skew import join_by_size
from shelfstar.llm.words import slices, words
from shelfstar.sources.storage import materialize

SEED = 42
# Shingles whose hash bits are counted at a time.
SHINGLES = 1 << 14
# Fingerprints that one group of the search may hold.
GROUP_SIZE = 200_000


def simhash(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit fingerprint. Fewer words than `shingle` are one shingle;
    a text without words has fingerprint zero."""
    own = words(text)
    if not own:
        return 0
    line = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own])
    starts = (ends - [len(w) + 1 for w in own]).tolist()
    stops = (ends - 1).tolist()[shingle - 1 :] or [len(line)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(stops), SHINGLES):
        part = stops[k : k + SHINGLES]
        hashes = np.fromiter(
            (digest(line[a:b], SEED) for a, b in zip(starts[k:], part)), "<u8", len(part)
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, np.int64)
    return sum(1 << i for i in np.flatnonzero(counts * 2 > len(stops)).tolist())


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Id and `fingerprint` (a long with the 64 bits) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes = [simhash(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("id"), pa.array(np.array(codes, np.uint64).view(np.int64))],
                ["id", "fingerprint"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _blocks(fixed: int, parts: int) -> list[int]:
    """The bits outside the mask `fixed` in `parts` blocks, each joined to it."""
    free = [i for i in range(64) if not fixed >> i & 1]
    return [
        fixed | sum(1 << i for i in block.tolist())
        for block in np.array_split(np.array(free, object), parts)
        if len(block)
    ]


def search_groups(codes: DataFrame, distance: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """`codes` (fingerprint, distinct) once per group that it is searched in:
    mask, value (the fingerprint's bits under the mask), fingerprint."""

    def keyed(df: DataFrame, masks) -> DataFrame:
        return df.select(F.explode(masks).alias("mask"), "fingerprint").select(
            "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint"
        )

    def literal(masks: list[int]):
        return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])

    level = _blocks(0, distance + 1)
    groups = keyed(codes, literal(level))
    done = None
    while True:
        large = groups.groupBy("mask", "value").count().where(F.col("count") > group_size)
        if large.isEmpty():
            return groups if done is None else done.unionByName(groups)
        large = large.select("mask", "value")
        small = groups.join(large, ["mask", "value"], "left_anti")
        done = small if done is None else done.unionByName(small)
        finer = {m: _blocks(m, distance + 1) for m in level}
        masks = F.create_map(*[x for m, b in finer.items() for x in (F.lit(_signed(m)).cast("long"), literal(b))])
        groups = keyed(groups.join(large, ["mask", "value"]), masks[F.col("mask")])
        level = sorted({m for b in finer.values() for m in b})


def links(codes: DataFrame, distance: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect all which differ
    in at most `distance` bits, directly or through others; one edge at most per
    fingerprint and search group, not one per pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, group_size):
            code = table.column("fingerprint").to_numpy().view(np.uint64)
            mask, value = table.column("mask").to_numpy(), table.column("value").to_numpy()
            new = np.r_[False, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]
            group = np.cumsum(new)
            order = np.lexsort((gray_rank(code), group))
            code = code[order]
            label = GrayIndex(code, group[order]).components(distance)
            linked = label != np.arange(len(label))
            code = code.view(np.int64)
            yield pa.record_batch([pa.array(code[linked]), pa.array(code[label[linked]])], ["a", "b"])

    return (
        search_groups(codes, distance, group_size)
        .repartition("mask", "value")
        .sortWithinPartitions("mask", "value", "fingerprint")
        .mapInArrow(run, "a long, b long")
    )


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """The sorted rows in tables of about `least` rows that cut no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        mask, value = table.column("mask").to_numpy(), table.column("value").to_numpy()
        last = np.flatnonzero((mask != mask[-1]) | (value != value[-1]))
        if len(last):
            cut = int(last[-1]) + 1
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    folder: str,
    shingle: int = 4,
    distance: int = 4,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """One row per row of `docs`: its id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id reachable through fingerprints that differ
    in at most `distance` bits.

    Null and blank texts have fingerprint zero and link like any other. Null
    ids are passed over for the smallest id (null if a group has no other).
    Repeated rows stay as they are. `folder` takes intermediate tables. An
    empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle), f"{folder}/fingerprints")
    codes = materialize(
        rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("size")),
        f"{folder}/codes",
    )
    edges = links(codes.select("fingerprint"), distance, group_size)
    stars = connected_components(edges, f"{folder}/components")
    rooted = materialize(
        codes.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        ),
        f"{folder}/rooted",
    )
    roots = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("codes"))
    named = join_by_size(
        rooted.select("fingerprint", "size", "root"), roots, "root", "codes", codes.count()
    ).select("fingerprint", "size", "component_id")
    named = materialize(named, f"{folder}/named")
    return join_by_size(rows, named, "fingerprint", "size", rows.count()).select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
