"""Archives, URL verdicts, version fingerprints, toxicity, language model and
pipeline on small rows made up for the test."""

import base64
import hashlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shelfstar.llm import language_model, queries, toxicity, url_filter, versions, warc
from shelfstar.llm.elias_fano import EliasFano, PackedInts
from shelfstar.llm.words import coded_words, words


def test_archives_read_back_whole_from_small_ranges(spark, tmp_path):
    big = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    rows = [(1, "http://a/", "same"), (9, None, "same"), (4, "http://a/\r\nx", ""), (5, "u", None), (6, "u", big), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, "page_id", "url", "html", str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    found = {r["record_id"]: r for r in warc.read_archives(archives, range_bytes=700).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page]["payload"] in (None, payload)
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {1: 9, 4: 5}
    empty = warc.write_archives(pages.limit(0), "page_id", "url", "html", str(tmp_path / "b"), "x")
    assert warc.read_archives(empty).count() == 0


def test_a_gzip_header_inside_a_record_is_passed_over():
    member = warc.record(1, "u", warc.MAGIC * 50, None, False, "x")
    foreign = warc.MAGIC + b"\0" * 20
    file = io.BytesIO(foreign + member + member)
    starts = [list(warc.members(file, k, k + 1)) for k in range(len(file.getvalue()))]
    assert sum(map(len, starts)) == 2


RULES = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x/", "block")]


def test_the_longest_rule_wins_and_the_classifier_judges_the_rest(spark):
    rows = [(1, "http://B.a.ORG/x/1?q#f"), (2, "https://a.org/y"), (3, "http://xa.org/x/"), (4, None), (5, "no scheme"), (6, "http://a.org"), (7, "http://spam.net/x/9")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = [(f"h{i}.net", "/x/1", "block") for i in range(30)] + [(f"h{i}.net", "/ok", "allow") for i in range(30)]
    model = url_filter.train(spark.createDataFrame(labelled, "host string, path string, verdict string"))
    found = {r["page_id"]: r for r in url_filter.judge(pages, "page_id", "url", RULES, model).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[1]["verdict"]) == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert [found[k]["rule"] for k in range(2, 8)] == ["org/", "org/", None, None, None, None]
    assert found[7]["verdict"] == "block"
    assert (found[4]["host"], found[5]["path"]) == ("", "")
    assert url_filter.train(spark.createDataFrame(labelled[:3], "host string, path string, verdict string")) is None


def test_fingerprints_recover_the_share_of_common_paragraphs(spark):
    rng = random.Random(5)
    texts = [None, "", "one line", "one line"] + ["\n".join(f"line {rng.randrange(400)}" for _ in range(n)) for n in (3, 40, 700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(versions.compare_versions(docs, "doc_id", "text").collect(), key=lambda r: r["doc_id"])

    def likeness(a, b):
        a, b = ({p for p in re.split(versions.BREAKS, t or "") if p} for t in (a, b))
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1

    for k, r in enumerate(found):
        own, following = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert r["edited_text"] == edited
        assert math.isclose(r["near_edited"], likeness(own, edited))
        assert math.isclose(r["near_next"], likeness(own, following))
    assert found[2]["fingerprint"] == found[3]["fingerprint"] != found[4]["fingerprint"]
    assert versions.compare_versions(docs.limit(0), "doc_id", "text").count() == 0


def test_texts_in_one_line_keep_most_of_their_likeness_when_edited(spark):
    rng = random.Random(6)

    def word():
        return "".join(rng.choices("efghimnorst", k=5))

    texts = [
        " ".join(f"{word()} {word()} {word()} {word()}e." for _ in range(40)),
        "".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) + "。" for _ in range(40)),
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(800)),
        "|".join(word() for _ in range(300)),
        " ".join(word() for _ in range(300)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in versions.compare_versions(docs, "doc_id", "text").collect():
        assert 0.5 < r["near_edited"] < 0.95
        assert r["near_next"] < 0.1


@pytest.mark.parametrize("range_rows", [1000, 7, 1])
def test_every_row_finds_the_next_one(spark, monkeypatch, range_rows):
    monkeypatch.setattr(versions, "RANGE_ROWS", range_rows)
    ids = [*random.Random(5).sample(range(-1000, 1000), 120), None]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string")
    order = sorted(ids, key=lambda i: -(10**9) if i is None else i)
    expected = {(i, str(following)) for i, following in zip(order, [*order[1:], order[0]])}
    found = versions.with_next(rows, "id", ["text"]).select("id", "next.text").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(ids)
    alike = rows.where("id IS NULL").unionByName(rows.where("id IS NULL"))
    assert [r["next"]["text"] for r in versions.with_next(alike, "id", ["text"]).collect()] == ["None", "None"]


def test_toxic_words_are_found_in_new_forms(spark, tmp_path):
    rng = random.Random(2)
    plain = ["river", "table", "window", "garden", "music", "paper"]
    rows, labels = [], []
    for k in range(200):
        own = rng.choices(plain, k=30)
        if k % 4 == 0:  # "grumblo" stands for an insult
            own[5] = "grumblo" + rng.choice(["a", "es", "ing"])
        rows.append((k, " ".join(own)))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "doc_id", "text", "toxic", str(tmp_path / "1"))
    long = " ".join(rng.choices(plain, k=60_000))
    new = [("river grumbloed table",), ("garden music paper",), (None,), ("",), (long,)]
    score = [r["score"] for r in toxicity.scores(spark.createDataFrame(new, "text string"), "text", model).collect()]
    assert score[0] > 0.5 > max(score[1:])
    assert toxicity.scores(docs.limit(0), "text", model).count() == 0
    none = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), "doc_id", "text", "toxic", str(tmp_path / "2"))
    assert none.score(["anything"])[0] < 0.01


def test_compact_sequences_give_their_values_back():
    values = np.sort(np.random.default_rng(0).integers(0, 10**6, 3000))
    dense = EliasFano(*EliasFano.encode(np.arange(64)))  # no low bits at all
    assert dense[np.arange(64)].tolist() == list(range(64))
    at = np.arange(3000)
    assert (EliasFano(*EliasFano.encode(values))[at] == values).all()
    assert (PackedInts(PackedInts.pack(values, 20), 20)[at] == values).all()


@pytest.mark.parametrize("shard_tokens", [10_000, 100, 20])
def test_trigram_probabilities_match_plain_counts(spark, tmp_path, shard_tokens):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(1, 30))) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs, "text", str(tmp_path), order=3, shard_tokens=shard_tokens)
    assert bool(len(model.places.frequent)) == (shard_tokens == 20)
    runs = Counter()
    for text in texts:
        line = ["<s>", *(text or "").split(), "</s>"]
        runs.update(tuple(line[i:j]) for i in range(len(line)) for j in range(i + 1, min(i + 4, len(line) + 1)))
    single = {k[0]: n for k, n in runs.items() if len(k) == 1 and k != ("<s>",)}
    total = sum(single.values())

    def chance(context, word):
        if not context:
            return (single.get(word, 0) + 1) / (total + len(single) + 1)
        after = {k[-1]: n for k, n in runs.items() if k[:-1] == context}
        shorter = chance(context[1:], word)
        if not after:
            return shorter
        uses = sum(after.values())
        return max(after.get(word, 0) - 0.75, 0) / uses + 0.75 * len(after) / uses * shorter

    for text in ("a b c d", "a zz b", "", "g g g g g"):
        line = ["<s>", *text.split(), "</s>"]
        expected = sum(math.log10(chance(tuple(line[max(0, i - 2) : i]), line[i])) for i in range(1, len(line)))
        assert abs(model.score([text])["score"][0] - expected) < 1e-3 * len(line)


@pytest.mark.parametrize("texts, last", [(["one two", "two", None], 0.25 / 3 + 0.75 * 0.4), (["a b c d e f"], None), ([], None)])
def test_few_short_texts_make_a_model(spark, tmp_path, texts, last):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = language_model.train(docs, "text", str(tmp_path), order=3)
    found = language_model.scores(docs.select("text", "text").toDF("id", "text"), "id", "text", model).collect()
    assert len(found) == len(texts) and all(r["score"] < 0 for r in found)
    if last:  # an empty text: its end after the start, which three words follow once each
        (empty,) = [r for r in found if r["id"] is None]
        assert abs(empty["score"] - math.log10(last)) < 1e-3


def test_document_scores_look_two_words_back(spark, tmp_path):
    texts = ["a b c", "x b d"] * 60 + ["a b d"]  # as pairs of words all are about equally likely
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["score"] for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    assert found[0] - found[len(texts) - 1] > 0.5


def test_words_are_coded_as_they_are_split():
    texts = [" a  B\x0bb\n", None, "", " \t", "a\x1cb \u00c9\u00a0x \x85 \ud800"]
    for end in (None, b"\n"):
        distinct, codes, counts = coded_words(texts, end)
        expected = [words(t) + [end] * (end is not None) for t in texts]
        assert [distinct[c] for c in codes] == sum(expected, []) and counts.tolist() == list(map(len, expected))
        assert len(set(distinct)) == len(distinct) == len(set(sum(expected, [])))
    assert [len(x) for x in coded_words([], b"\n")] == [0, 0, 0]


def test_pipeline_stages_keep_columns_and_drop_copies(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, text, 0), (2, text, 1), (3, text.replace("word9 ", "other "), 2), (4, "clean", 3), (4, "clean", 3), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int")
    spark.createDataFrame(rows, docs.schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for (_, stage), left in zip(corpus_pipeline.STAGES[:3], (6, 4, 3)):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "row_number"]
        assert docs.count() == left
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 3
