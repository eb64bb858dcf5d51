"""Corpus jobs over a folder of tables, each taking (spark, folder) and returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.byte_bpe import decode_ids, encode_texts, ids_sha256
from martforge.llm.chats import render_chats
from martforge.llm.decontamination import find_items
from martforge.llm.packing import pack_documents
from martforge.llm.quality_rules import judge
from martforge.llm.ranked_search import search
from martforge.llm.sharding import interleave
from martforge.llm.simhash import near_duplicate_groups
from martforge.llm.substring_dedup import remove_repeats
from martforge.llm.surrogates import replace_personal_data
from martforge.llm.token_counts import count_tokens
from martforge.llm.token_files import TokenFiles, write_token_files
from martforge.session import scratch_dir

# Surrogates of these jobs; a production run takes its key from a secret store.
SURROGATE_KEY = "corpus"
# The key of the training order; another key gives another epoch's order.
ORDER_KEY = "epoch-0"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer_file() -> str:
    """The tokenizer that drops white space, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many stand in passages of 13 words that an earlier one has, and a digest of the rest."""
    kept = remove_repeats(read(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of one mixture: equal row counts, each source in proportion."""
    rows = read(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return interleave(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text and whether it is worth training on."""
    return judge(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), word_tokenizer_file(), length=4096, keep_ids=False)
    return pieces.drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their words that is repeated."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    return replace_personal_data(read(spark, folder, "documents"), SURROGATE_KEY)


def training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in training order; where each piece of each document lies."""
    files = TokenFiles(scratch_dir(spark, "token-files"))
    end_id = 49407  # the tokenizer's own end of text
    return write_token_files(read(spark, folder, "documents"), word_tokenizer_file(), files, ORDER_KEY, end_id)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no beginning of another one, as training text."""
    return render_chats(read(spark, folder, "conversations"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under a unigram vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents"), model)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document under a multilingual byte-level vocabulary, decoded again; digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", ids_sha256("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, as candidates for a closer look."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)
