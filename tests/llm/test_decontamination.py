"""Planted benchmark items, whole and edited, against documents that only quote a phrase."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martforge.llm.decontamination import EQUAL, Items, _aligned, drop_contaminated, find_items


def corpus():
    """Texts of random words: some hold an item, whole or edited; others share a short phrase with one."""
    rng = random.Random(14)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    stock = words(7)
    items = [(i, words(rng.randint(10, 25)) + stock + words(rng.randint(3, 25))) for i in range(30)]
    rows, expected = [], set()
    for d in range(300):
        text = words(rng.randint(0, 300))
        i, item = rng.choice(items)
        kind = d % 4
        if kind == 0:
            text[5:5] = item
        elif kind == 1:  # one word in ten changed, left out or added
            edited = []
            for k, w in enumerate(item):
                edited += [w] if k % 10 != 5 else rng.choice([[], ["new"], [w, "new"]])
            text += [w.upper() + "," for w in edited]
        elif kind == 2:
            text += item[:9] + words(30) + stock
        if kind < 2:
            expected.add((d, i))
        rows.append((d, " ".join(text)))
    return rows, [(i, " ".join(w)) for i, w in items], expected


def test_finds_whole_and_edited_items_only(spark, documents):
    rows, items, expected = corpus()
    docs, items = documents(rows), spark.createDataFrame(items, "item_id long, text string")
    got = find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert all(r.similarity == 1 for r in got if r.doc_id % 4 == 0)
    in_blocks = find_items(docs, items, block_bytes=1000).collect()
    assert {(r.doc_id, r.item_id) for r in in_blocks} == expected
    left = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert left == {d for d, _ in rows} - {d for d, _ in expected}


@pytest.mark.parametrize("copies", [10, 11, 1000])
def test_finds_an_edited_copy_however_often_it_stands(spark, documents, copies):
    rng = random.Random(17)
    item = [f"i{k}" for k in range(30)]
    edited = " ".join("new" if k % 10 == 5 else w for k, w in enumerate(item))
    rows = [(d, " ".join([*(f"w{rng.randrange(5000)}" for _ in range(20)), edited])) for d in range(copies)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = find_items(documents(rows), items).collect()
    assert sorted((r.doc_id, r.similarity, r.start_word) for r in got) == [(d, 0.9, 20) for d in range(copies)]


def test_finds_copies_without_a_run_of_unchanged_words(spark, documents):
    item = [f"i{k}" for k in range(25)]
    changed = ["new" if k % 5 == 4 else w for k, w in enumerate(item)]
    longer = [w for k, word in enumerate(item) for w in ([word, "new"] if k % 2 else [word])]
    too_few = ["new" if k % 4 == 3 else w for k, w in enumerate(item)]
    docs = documents([(d, " ".join(["a", "b", *text, "c"])) for d, text in enumerate([changed, longer, too_few])])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.similarity, r.start_word) for r in find_items(docs, items).collect()}
    assert got == {(0, 0.8, 2), (1, 1.0, 2)}


def test_alignment_score_matches_plain_dynamic_programming():
    rng = random.Random(15)
    for _ in range(60):
        item = [rng.randrange(6) for _ in range(rng.randint(5, 14))]
        step, slack = len(item) // 2, len(item) // 2 + 1
        text = [rng.randrange(6) for _ in range(len(item) + step + slack)]
        best = (0, 0)
        above = [(0, 0)] * (len(text) + 1)
        for w in item:
            row = [(0, 0)]
            for k, t in enumerate(text):
                s, m = above[k]
                diagonal = (s + EQUAL, m + 1) if t == w else (s - 1, m)
                up, left = (above[k + 1][0] - 1, above[k + 1][1]), (row[k][0] - 1, row[k][1])
                cell = max(diagonal, up, left)
                row.append(cell if cell[0] > 0 else (0, 0))
            above, best = row, max(best, *row)
        share, _ = _aligned(
            np.array(item, np.uint64), np.array(text, np.uint64), np.array([0]), np.array([len(text)]), np.array([0])
        )
        assert round(share[0] * len(item)) == best[1]


def test_odd_rows(spark, documents):
    item = " ".join(f"i{k}" for k in range(20))
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "two words"), (None, item + " x")], "item_id long, text string")
    docs = documents([(1, None), (2, ""), (3, item), (3, item), (None, item), (4, "a " * 50_000 + item)])
    got = sorted((r.doc_id or -1, r.item_id or -1) for r in find_items(docs, items).collect())
    assert got == sorted((d, i) for d in (3, 3, -1, 4) for i in (1, 1, -1))
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {1, 2, None}
    assert find_items(docs, items.where("item_id > 9")).count() == 0
    assert find_items(docs.where("doc_id > 9"), items).count() == 0


@pytest.mark.parametrize("first, last", [(0x4E00, 0x5200), (0x3041, 0x3096), (0x0E01, 0x0E2E)], ids=["Chinese", "Japanese", "Thai"])
def test_scripts_without_blanks(spark, documents, first, last):
    """Random characters of one script; copies stand in running text, some with one character in ten changed."""
    rng = random.Random(first)
    text = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
    items = [(i, text(30) + "。" + text(8)) for i in range(5)]
    edited = lambda item: "".join("x" if k % 10 == 5 else c for k, c in enumerate(item))
    rows = [(i, text(200) + item + text(50)) for i, item in items]
    rows += [(10 + i, text(90) + edited(item) + text(9)) for i, item in items] + [(20 + i, text(300) + item[:12]) for i, item in items]
    got = {(r.doc_id, r.item_id) for r in find_items(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(i, i) for i in range(5)} | {(10 + i, i) for i in range(5)}


def test_item_words_are_counted_in_every_document(spark, monkeypatch):
    seen = {}

    def rarest(items, counts, similarity, choose=Items.rarest):
        seen.update(counts)
        return choose(items, counts, similarity)

    monkeypatch.setattr(Items, "rarest", rarest)
    item = "alpha beta gamma delta epsilon"
    docs = spark.createDataFrame([(i, f"Alpha {i}, beta!") for i in range(100)], "doc_id long, text string")
    assert find_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 0
    assert sorted(seen.values()) == [100, 100]
