"""Token ids, files and packed sequences against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstar.llm.packing import pack
from shelfstar.llm.pieces import PieceModel, encode, with_decoded
from shelfstar.llm.queries import piece_file, tokenizer_file
from shelfstar.llm.token_files import read_token_files, write_token_files
from shelfstar.llm.tokens import TextEncoder

# Made-up texts with odd characters.
TEXTS = [
    None, "", " a  b\n", "Don't I'd x's 's 12 345", "é ́x É Über İstanbul ΑΣ ΣΑ K", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "🙂👩‍👧 \x85 x\x1cy ​q", "Word word. WORD, word!? (word)", "İİ. İ, क़. क़ क़क! H̱! ẖ J̌x 12.5% A1!", "long " * 5000, "same", "same",
]


def _ids(text):
    found = Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids
    return np.array(found, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder = Tokenizer.from_file(path), TextEncoder(path)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(TEXTS)] == expected


def _docs(spark):
    return spark.createDataFrame([(None if i == 3 else 40 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")


def test_files_hold_all_ids_in_order(spark, tmp_path):
    parts = write_token_files(_docs(spark), "doc_id", "text", tokenizer_file(), 2, str(tmp_path / "a"))
    found = sorted(read_token_files(parts).collect(), key=lambda r: r["start"])
    order = sorted(range(len(TEXTS)), key=lambda i: -1 if i == 3 else 40 - i)
    ids = [_ids(TEXTS[i]) + b"\x02\0\0\0" for i in order]
    assert [r["doc_id"] for r in found] == [None if i == 3 else 40 - i for i in order]
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(x) for x in ids]
    assert [r["start"] for r in found] == np.cumsum([0] + [len(x) // 4 for x in ids[:-1]]).tolist()
    empty = write_token_files(_docs(spark).limit(0), "doc_id", "text", tokenizer_file(), 2, str(tmp_path / "b"))
    assert read_token_files(empty).count() == 0


def test_pieces_cover_every_text_once_without_padding(spark, tmp_path):
    found = pack(_docs(spark), "doc_id", "text", tokenizer_file(), 2, str(tmp_path / "a"), window=256).collect()
    texts, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r["start"], r["offset"])):
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + bytes(r["ids"])
        assert len(texts[r["doc_id"]]) == 4 * (r["start"] + r["length"])
    assert texts == {(None if i == 3 else 40 - i): _ids(t) + b"\x02\0\0\0" for i, t in enumerate(TEXTS)}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n.bit_count() == 1 for n in sequences.values())
    assert pack(_docs(spark).limit(0), "doc_id", "text", tokenizer_file(), 2, str(tmp_path / "b")).count() == 0
    # This vocabulary fits into two bytes an id, which is how they are kept in between.
    stored = spark.read.parquet(str(tmp_path / "a" / "tokens")).selectExpr("sum(length(ids))").first()[0]
    assert stored == 2 * sum(r["length"] for r in found)


def test_pieces_have_the_largest_score_and_decode_to_the_text():
    model = PieceModel(piece_file())

    def best(line):  # over every way to cut the text
        score = [0.0] + [float("-inf")] * len(line)
        for stop in range(1, len(line) + 1):
            for start in range(stop):
                piece = model.score.get(line[start:stop])
                worth = piece[0] if piece else model.unknown if stop == start + 1 else float("-inf")
                score[stop] = max(score[stop], score[start] + worth)
        return score[-1]

    for text in ("thing", "  two spaces", "loweiung. naïve", "aaaaaaaaab" * 20, "日本 🙂"):
        raw = model.encode(text)
        assert model.decode(raw) == text
        if "🙂" not in text:
            ids = np.frombuffer(raw, "<u4").tolist()
            assert sum(model.score[model.text[i]][0] for i in ids) == best(model.processor.normalize(text))
    parts = list(model.search("▁" + "ab" * 3000))
    assert len(parts) > 10  # settled on the way
    assert model.encode(None) == model.encode("") == b""
    with pytest.raises(ValueError):
        model.decode(np.array([len(model.raw)], "<u4").tobytes())


def test_piece_tables_round_trip(spark):
    texts = [None, "", "same", "same", "two words. 日本 🙂", "long " * 5000 + "text"]
    docs = spark.createDataFrame([(i or None, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    found = with_decoded(encode(docs, "doc_id", "text", piece_file()), "ids", piece_file()).collect()
    assert {r["doc_id"]: r["decoded"] for r in found} == {(i or None): t or "" for i, t in enumerate(texts)}
    assert all(bool(r["ids"]) == bool(r["decoded"]) for r in found)
    assert encode(docs.limit(0), "doc_id", "text", piece_file()).count() == 0
