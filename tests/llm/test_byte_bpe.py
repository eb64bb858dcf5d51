"""Byte-level BPE against the library's own encoding of whole texts, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import regex
from pyspark.sql import functions as F

from martforge.llm import byte_bpe
from martforge.llm.byte_bpe import decode_ids, encode, encode_texts, encoding, ids_sha256

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
# Characters on which splitting depends: letters, digits, signs, short endings, white space of several kinds.
ALPHABET = ["a", "s", "'", "'s", "7", "!", "é", "中", "👍", " ", " ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\x85", "\r\n"]


@pytest.mark.parametrize("seed", range(4))
def test_parts_give_the_ids_of_the_whole(seed, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "LONG_BLANKS", re.compile(f"[{byte_bpe.BLANK}]{{3,}}"))
    by, rng = encoding(RANKS), random.Random(seed)
    for _ in range(500):
        text = "".join(rng.choices(ALPHABET, k=rng.randint(0, 60)))
        assert encode(text, by).tolist() == by.encode_ordinary(text), repr(text)


def test_blanks_are_the_white_space_of_unicode():
    blank, property_ = re.compile(f"[{byte_bpe.BLANK}]"), regex.compile(r"\p{White_Space}")
    assert all(bool(blank.match(chr(c))) == bool(property_.match(chr(c))) for c in range(0x110000))


def test_odd_rows_round_trip(spark, documents):
    texts = [
        None, "", " ", "plain words", "plain words", "<|endoftext|> is text here", "é👍中文\x00", "x" * 300_000,
        " " * 1_200_000, "a" + "\n" * 1_200_000 + "b", "word's 12 " * 40_000,
    ]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(None, "no id")]).withColumn("ids", F.lit(1))
    encoded = encode_texts(docs, RANKS)
    rows = {r.doc_id: r for r in decode_ids(encoded, RANKS).withColumn("digest", ids_sha256("ids")).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert rows[i].n_tokens == len(rows[i].ids) // 4
    by = encoding(RANKS)
    for i in (0, 3, 5, 6, 10):
        expected = ",".join(map(str, by.encode_ordinary(texts[i] or "")))
        assert rows[i].digest == hashlib.sha256(expected.encode()).hexdigest()
    assert encode_texts(docs.limit(0), RANKS).count() == 0


def test_null_ids_decode_to_null(spark):
    rows = decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids binary"), RANKS).collect()
    assert rows[0].decoded is None
