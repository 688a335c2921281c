"""Ranked search against scoring every document, on rows made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from shelfstar.llm import lexical_search
from shelfstar.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k):
    """Every document scored for every query, in plain integers."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(_terms(text))
    out = set()
    for item, terms in items.items():
        scored = []
        for doc, count in counts:
            norm = 10 + 90 * sum(count.values()) * n_docs // max(total, 1)
            score = 0
            for term in terms:
                holding = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * norm))
            if score:
                scored.append((-score, doc is None, doc, score))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out |= {(item, rank, doc, score) for rank, (_, _, doc, score) in enumerate(scored[:k], 1)}
    return out


def _made_up(seed, rows):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(60)] + ["É", "Über", "漢字", "A1"]
    weights = [1 / (n + 1) for n in range(len(words))]
    return [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for i in range(rows)]


@pytest.mark.parametrize("shard_bytes", [16 << 20, 500])
def test_the_best_documents_are_those_of_scoring_all(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    docs = _made_up(1, 300) + [(400, None), (401, ""), (402, " .,\x00-"), (7, "w1 W1"), (None, "w3 É"), (403, "w5 " * 20_000)]
    queries = [(i, t) for i, t in _made_up(2, 12)] + [(3, "w59, w58"), (50, None), (51, "nowhere"), (None, "A1_a1")]
    made = spark.createDataFrame([(i, t, "x") for i, t in docs], "id long, text string, term string").repartition(3)
    index = build_index(made, "id", "text", str(tmp_path / "index"))
    asked = spark.createDataFrame(queries, "id int, text string")
    found = {tuple(r) for r in search(index, asked, "id", "text", 10, str(tmp_path / "found")).collect()}
    assert found == _ranked(docs, queries, 10)


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    docs = spark.createDataFrame([("a", "some text")], "id string, text string")
    empty = build_index(docs.limit(0), "id", "text", str(tmp_path / "1"))
    assert search(empty, docs, "id", "text", 10, str(tmp_path / "2")).count() == 0
    index = build_index(docs, "id", "text", str(tmp_path / "3"))
    assert search(index, docs.limit(0), "id", "text", 10, str(tmp_path / "4")).count() == 0
    assert [r["doc_id"] for r in search(index, docs, "id", "text", 10, str(tmp_path / "5")).collect()] == ["a"]
