"""Measures against plain counting, accuracies against known ones, verdicts against labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from martforge.llm.quality_rules import estimate, judge, keep_good, measured
from tests.conftest import data_dir


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    again = {k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
    )


def test_measures_match_plain_counting(spark, documents):
    rng = random.Random(11)
    bits = ["a", "b", "É", "x😀", "#", "|", "\n", "\n\n", "\t", "\x0b", "\x0c \r", "\xa0", "same line\n", "\\", "$1"]
    texts = [None, "", " ", "\n", "a", "a b", "a b a b a b", "a a a a"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts.append(" ".join(str(k % 5000) for k in range(60_000)))
    got = measured(documents(list(enumerate(texts)))).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.row.doc_id])


def test_estimation_finds_known_accuracies():
    rng = random.Random(12)
    accuracies = (0.95, 0.9, 0.7, 0.99, 0.6)
    patterns = Counter()
    for _ in range(60_000):
        good = rng.random() < 0.5
        correct = [rng.random() < a for a in accuracies]
        patterns[tuple(0 if rng.random() < 0.2 else 1 if c == good else -1 for c in correct)] += 1
    assert all(abs(a - b) < 0.02 for a, b in zip(estimate(patterns, 5), accuracies))
    assert estimate({}, 2) == [0.8, 0.8]


def test_verdicts_agree_with_labels(spark):
    root = data_dir("sf0.1")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    judged = judge(docs, keep=["doc_id"]).where("not base_failed").select("row.doc_id", "kept").join(labels, "doc_id")
    rows = {(r.quality, r.kept): r.n for r in judged.groupBy("quality", "kept").agg(F.count("*").alias("n")).collect()}
    assert rows[1, True] > 0.99 * (rows[1, True] + rows.get((1, False), 0))
    assert rows[0, False] > 0.95 * (rows[0, False] + rows.get((0, True), 0))


def test_filter_keeps_columns_and_handles_odd_tables(spark, documents):
    rng = random.Random(13)
    good = [(i, ". ".join(" ".join(f"w{rng.randrange(9999)}" for _ in range(9)) for _ in range(12))) for i in range(30)]
    docs = documents(good + [(90, None), (91, ""), (92, "# " * 500), (good[0])]).withColumn("n_words", F.lit("mine"))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(30), 0])
    assert keep_good(docs.where("doc_id > 1000")).count() == 0
