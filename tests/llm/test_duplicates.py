"""Exact and near duplicates against brute force, on made-up rows."""

import random

import numpy as np
import pytest

from shelfstar.llm.exact_dedup import DigestIndex, deduplicate
from shelfstar.llm.gray_index import GrayIndex, gray_rank
from shelfstar.llm.near_dedup import links, near_duplicates, simhash

SCHEMA = "doc_id long, text string, digest string, row_number int"


def test_largest_id_of_equal_texts_stays_and_later_batches_are_known(spark, tmp_path):
    rows = [(1, "a", "x", 1), (5, "a", "y", 1), (3, "A", None, 2), (4, None, "", 3), (2, "", "", 3), (7, "b", "", 0), (7, "b", "", 0), (None, "c", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    index = str(tmp_path / "index")
    found = deduplicate(docs, "doc_id", "text", index, str(tmp_path / "1"), "first").collect()
    assert len(found) == len(rows)
    kept = sorted((r["doc_id"] or 0, r["group_size"]) for r in found if r["kept"])
    assert kept == [(0, 1), (3, 1), (4, 2), (5, 2), (7, 2)]
    again = spark.createDataFrame([(9, "a", "", 0), (10, "new", "", 0)], SCHEMA)
    later = {r["doc_id"]: r for r in deduplicate(again, "doc_id", "text", index, str(tmp_path / "2"), "second").collect()}
    assert (later[9]["kept"], later[9]["keep_id"]) == (False, 5)
    assert later[10]["kept"]
    assert deduplicate(docs.limit(0), "doc_id", "text", index, str(tmp_path / "3"), "third").count() == 0


def test_a_batch_that_runs_again_gets_the_same_rows(spark, tmp_path):
    index = str(tmp_path / "index")

    def run(batch, rows, attempt):
        docs = spark.createDataFrame(rows, "id long, text string").repartition(attempt)
        found = deduplicate(docs, "id", "text", index, str(tmp_path / f"{batch}-{attempt}"), batch)
        return sorted((r["id"], r["keep_id"], r["kept"]) for r in found.collect())

    first, second = [(1, "a"), (2, "a"), (3, "b")], [(4, "a"), (5, "c"), (6, "c")]
    expected = [(4, 2, False), (5, 6, False), (6, 6, True)]
    assert run("first", first, 1) == run("first", first, 2) == [(1, 2, False), (2, 2, True), (3, 3, True)]
    assert run("second", second, 1) == run("second", second, 3) == expected
    # The first batch is not held against what came after it.
    assert run("first", first, 3) == [(1, 2, False), (2, 2, True), (3, 3, True)]
    assert DigestIndex(spark, index, "struct<id:bigint,row:bigint>").read().count() == 3


def _components(codes: list[int], distance: int) -> list[int]:
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def _clustered(seed: int, size: int) -> list[int]:
    rng = random.Random(seed)
    codes = {0, (1 << 64) - 1}
    while len(codes) < size:
        code = rng.choice(sorted(codes)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(7)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    return sorted(codes)


@pytest.mark.parametrize("seed", [1, 2])
def test_gray_index_finds_every_link(seed):
    codes = np.array(_clustered(seed, 150), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    found = GrayIndex(codes, np.zeros(len(codes), int)).components(4)
    assert found.tolist() == _components(codes.tolist(), 4)


@pytest.mark.parametrize("group_size", [200_000, 20])
def test_links_connect_what_brute_force_connects(spark, group_size):
    codes = _clustered(3, 120)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    edges = links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 4, group_size).collect()
    label = {c: c for c in signed}
    for _ in codes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    expected = _components(codes, 4)
    groups = {}
    for c, e in zip(signed, expected):
        groups.setdefault(e, set()).add(label[c])
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_near_copies_share_a_component_and_odd_rows_have_one(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(4, text), (9, text.replace("word7 ", "changed ")), (2, None), (3, " \n"), (6, "short"), (6, "short"), (None, "SHORT")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, "doc_id", "text", str(tmp_path)).collect()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(rows)
    assert component == {4: 4, 9: 4, 2: 2, 3: 2, 6: 6, None: 6}
    assert simhash("one two", 4) == simhash("ONE  two", 4) != 0
    assert near_duplicates(docs.limit(0), "doc_id", "text", str(tmp_path / "none")).count() == 0
