"""Token counts against the tokenizer that makes the tokens."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from martforge.llm.token_counts import UnigramCounter, count_tokens, scored_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def tokenizer(pieces):
    """A unigram tokenizer that cuts at white space and falls back to bytes."""
    full = [("<unk>", 0.0), *[(f"<0x{b:02X}>", 0.0) for b in range(256)], *pieces.items()]
    made = Tokenizer(models.Unigram(full, unk_id=0, byte_fallback=True))
    blanks = pre_tokenizers.Split(Regex("[ \\t\\n\\x0b\\f\\r]+"), "removed")
    made.pre_tokenizer = pre_tokenizers.Sequence([blanks, pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    return made


def words(text):
    return [w.decode() for w in text.encode().split()]


@pytest.mark.parametrize("seed", range(5))
def test_ties(seed):
    """Whole-number scores over a small alphabet tie all the time."""
    rng = random.Random(seed)
    pieces = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 4))): -float(rng.randint(1, 3)) for _ in range(15)}
    exact, counter = tokenizer(pieces), UnigramCounter(pieces)
    for _ in range(300):
        text = "".join(rng.choice("aaabbb cé") for _ in range(rng.randint(0, 30)))
        assert counter.count(words(text)) == len(exact.encode(text).ids), text


def test_documents(spark, documents):
    pieces = scored_pieces(MODEL)
    exact = tokenizer(pieces)
    rng = random.Random(3)
    alphabet = "etaoin shrdlu\n\tÄéЖ中🙂.,7 "
    rows = [(i, "".join(rng.choice(alphabet) for _ in range(200))) for i in range(40)]
    rows += [(50, "The quick brown fox, internationalisation and naïve cafés."), (51, None), (52, " \n"), (None, "x" * 5000), (50, "again")]
    got = sorted((r.doc_id or -1, r.n_words, r.n_tokens) for r in count_tokens(documents(rows).withColumn("n_tokens", F.lit("clash")), MODEL).collect())
    assert got == sorted((i or -1, len(words(t or "")), len(exact.encode(t or "").ids)) for i, t in rows)
    assert count_tokens(documents(rows).where("doc_id > 99"), MODEL).count() == 0
