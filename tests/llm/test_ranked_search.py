"""Ranked search against a plain scoring of every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martforge.llm import ranked_search
from martforge.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ITEMS = "item_id long, text string"


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_search(docs, items, k):
    """Score every document for every item."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    lengths = [sum(c.values()) for _, c in held]
    n, length = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        scores = []
        for (doc_id, c), size in zip(held, lengths):
            m = 50 + 50 * size * n // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in own if c[t]
            )
            scores += [(-score, doc_id)] if score else []
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed, settings", [(0, {}), (1, {"owners": 1}), (2, {"owners": 5, "bundle": 3}), (3, {"block_bytes": 100})])
def test_equals_plain_scoring(spark, documents, monkeypatch, seed, settings):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 40)  # several blocks, so that bundles are merged
    rng = random.Random(seed)
    # A few words are in nearly every text, most in few.
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "中文", "Up", "up", "x-y", "7"]
    text = lambda most: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(rng.randint(0, most)))
    docs = [(i * 7, text(40)) for i in range(300)]
    docs += [(5000, docs[3][1]), (5001, docs[3][1]), (5001, docs[3][1]), (5002, None), (5003, ""), (None, "w1 w2"), (5004, "w5 " * 20_000)]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, ""), (52, "not there"), (None, "w9 w3"), (3, "w40 w41")]
    # Columns with the operator's own names must not disturb it.
    frame = documents(docs).withColumn("block", F.lit(1)).withColumn("score", F.lit("x"))
    assert found(search(frame, spark.createDataFrame(items, ITEMS), k=10, **settings)) == plain_search(docs, items, 10)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert search(documents([]), items).count() == 0
    assert search(documents([(1, "a b"), (2, "c")]), items.limit(0)).count() == 0
    assert search(documents([(1, None)]), items).count() == 0
