"""Removal of repeated passages, against a direct search over every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martforge.llm.substring_dedup import _anchors, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_every_window(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i, ws in words.items():
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k: k + window])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k: k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_matches_every_window_search(spark, documents):
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n)] for n in (12, 13, 14, 20, 60)]
    rows = [(900, None), (901, ""), (902, " \t\n "), (903, "one two")]
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 9))] + rng.choice(passages)
        rows.append((i * 7 % 120, rng.choice([" ", "\n", " x \x0b"]).join(words)))
    expected = by_every_window(rows, 13)
    assert sum(v[1] for v in expected.values()) > 500
    assert result(remove_repeats(documents(rows))) == expected


def test_small_alphabet_and_other_window(spark, documents):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 60)))) for i in range(40)]
    for window in (4, 9):
        assert result(remove_repeats(documents(rows), window)) == by_every_window(rows, window)


def test_one_very_long_text_and_copies(spark, documents):
    long = " ".join(f"n{k}" for k in range(200_000))
    got = result(remove_repeats(documents([(5, long), (6, long), (7, long + " end")])))
    assert got[5][1] == 0
    assert got[6] == (200_000, 200_000, "")
    assert got[7] == (200_001, 200_000, "end")


def test_repeated_rows_and_missing_ids(spark, documents):
    text = " ".join(f"n{k}" for k in range(20))
    got = sorted(
        ((r.doc_id or -1, r.n_removed) for r in remove_repeats(documents([(1, text), (1, text), (None, text), (2, text)])).collect())
    )
    assert got == [(-1, 0), (1, 0), (1, 0), (2, 20)]


def test_empty_table(spark, documents):
    assert remove_repeats(documents([(1, "a")]).where("doc_id > 1")).count() == 0


def test_one_id_with_different_texts(spark, documents):
    """Each row loses what a smaller id has, at its own places, and nothing to rows of its own id."""
    word = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared, own, other = word("s", 20), word("o", 60), word("x", 60)
    rows = [
        (1, shared), (5, own + shared), (5, other[:3]), (5, other + own[:20]), (5, other[:20] + shared + other[20:]),
        (5, own + shared), (7, other[5:30]), (7, word("y", 25)), (9, None),
    ]
    text = lambda words: words and " ".join(words)
    # A column with a name that the operator uses itself must not disturb it.
    frame = documents([(i, text(words)) for i, words in rows]).withColumn("base", F.lit(7))
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(frame).collect())
    without = lambda words, gone: " ".join(w for w in words or [] if w not in gone)
    gone = {1: (), 5: shared, 7: other, 9: ()}
    expected = [(i, len(words or []), len(words or []) - len(without(words, gone[i]).split()), without(words, gone[i])) for i, words in rows]
    assert got == sorted(expected)


def test_frequent_passage_does_not_meet_in_one_partition(spark, documents):
    """Of a passage that every document holds, each slice of the corpus sends only a few places on."""
    passage = " ".join(f"p{k}" for k in range(14))
    rows = [(i, " ".join([f"u{i}x{k}" for k in range(i % 9)] + [passage])) for i in range(3000)]
    batch = pa.RecordBatch.from_pydict(
        {"doc_id": pa.array([i for i, _ in rows], pa.int64()), "text": [t for _, t in rows], "base": pa.array([0] * len(rows), pa.int64())}
    )
    sent = [np.frombuffer(r["hashes"], np.uint32) for b in _anchors(7, 16)([batch]) for r in b.to_pylist() if r["hashes"]]
    assert np.unique(np.concatenate(sent), return_counts=True)[1].max() < 50
    assert result(remove_repeats(documents(rows, 7))) == by_every_window(rows, 13)
