"""Corpus jobs as functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import (
    chat,
    conversation_trie,
    exact_dedup,
    language_model,
    lexical_search,
    near_dedup,
    packing,
    pieces,
    token_files,
    toxicity,
    url_filter,
    versions,
    warc,
)
from shelfstar.sources.storage import run_folder

# The end of a document in token files and packed sequences.
END_ID = 2
# The pages carry no crawl date; archives need one.
CRAWL_DATE = "2026-12-31T00:00:00Z"
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    """The word-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def lossless_tokenizer_file() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _remainder(column: str, modulus: int) -> F.Column:
    """crc32 of the id as text, modulo `modulus`: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays: the one with the
    largest doc_id. Starts a new digest index, so every text is new."""
    folder = run_folder(spark, "exact-dedup")
    found = exact_dedup.deduplicate(
        _table(spark, base_dir, "documents"), "doc_id", "text", f"{folder}/index", folder, "documents"
    )
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles are
    chained by links of at most 4 differing bits."""
    return near_dedup.near_duplicates(
        _table(spark, base_dir, "documents"), "doc_id", "text", run_folder(spark, "near-dedup")
    )


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents but for a held-out quarter of the ids."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    known = labels.where(_remainder("doc_id", 4) != 2)
    return toxicity.train(docs, known, "doc_id", "text", "toxic", run_folder(spark, "toxicity-model"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the ids is held out:
    their labels are not used for training, so they measure the scores."""
    docs = _table(spark, base_dir, "documents")
    return toxicity.scores(docs.select("doc_id", "text"), "text", toxicity_model(spark, base_dir)).select(
        "doc_id",
        F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pieces of `docs` in sequences of up to 4096 tokens, with their ids."""
    return packing.pack(docs, "doc_id", "text", tokenizer_file(), END_ID, run_folder(spark, "packing"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens, filled with related documents;
    one row per piece of a document, with a checksum of its ids."""
    pieces = pack_documents(spark, _table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in the binary files of the corpus,
    with a checksum of the ids that the files hold."""
    parts = token_files.write_token_files(
        _table(spark, base_dir, "documents"), "doc_id", "text", tokenizer_file(), END_ID,
        run_folder(spark, "token-files"),
    )
    return token_files.read_token_files(parts)


def version_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike every document is to an edited version of itself and to the
    next document, from fingerprints of their paragraphs."""
    found = versions.compare_versions(_table(spark, base_dir, "documents"), "doc_id", "text")
    return found.withColumn("edited_sha256", F.sha2("edited_text", 256)).drop("edited_text")


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated pages as revisits, and list the
    records that reading the archives finds."""
    archives = warc.write_archives(
        _table(spark, base_dir, "pages"), "page_id", "url", "html", run_folder(spark, "archives"), CRAWL_DATE
    )
    return warc.read_archives(archives, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to keep by their URL. URLs that a rule decides are the
    labelled examples for all others."""
    pages = _table(spark, base_dir, "pages")
    model = url_filter.train(url_filter.labelled_by_rules(pages, "url", URL_RULES))
    return url_filter.judge(pages, "page_id", "url", URL_RULES, model)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a trigram model of the corpus. A
    seventh of the ids is held out from the counts, to compare the scores of
    new documents with those of single words."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out), "text", run_folder(spark, "language-model"), order=3)
    return language_model.scores(docs, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again: number
    of ids, their checksum, and length and digest of the decoded text."""
    path = piece_file()
    ids = pieces.encode(_table(spark, base_dir, "documents"), "doc_id", "text", path)
    return pieces.with_decoded(ids, "ids", path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.length("decoded").cast("long").alias("decoded_chars"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by shared terms."""
    folder = run_folder(spark, "lexical-search")
    index = lexical_search.build_index(_table(spark, base_dir, "documents"), "doc_id", "text", f"{folder}/index")
    found = lexical_search.search(index, _table(spark, base_dir, "benchmark"), "item_id", "text", 10, folder)
    return found.withColumnRenamed("query_id", "item_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training and read back:
    number of turns, digests of all turns and of the text under the loss mask, and
    the lengths of that text and of the formatted conversation."""
    path = lossless_tokenizer_file()
    chats = chat.format_chats(turns, "conv_id", "turn", "role", "text", path)
    return chat.chat_digests(chat.read_chats(chats, "conv_id", path), "conv_id")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations share, with the words that keeping it once
    would save."""
    return conversation_trie.prefix_trie(turns, conversations, run_folder(turns.sparkSession, "conversation-trie"))
