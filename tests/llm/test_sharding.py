"""Interleaved shards: complete, even, gapless and true to the mixture."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from martforge.llm.sharding import interleave


def test_even_gapless_and_mixed(spark, documents):
    rows = [(i, f"t{i}", "hot" if i % 3 == 0 else None if i % 10 == 1 else f"s{i % 5}") for i in range(1003)]
    got = interleave(documents(rows).withColumn("slot", F.lit("old"))).collect()
    assert sorted(r.doc_id for r in got) == list(range(1003))
    shards = Counter(r.shard for r in got)
    assert set(shards) == set(range(8)) and max(shards.values()) - min(shards.values()) <= 1
    for s in range(8):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(shards[s]))
    mixture, sources = Counter((r.shard, r.source) for r in got), Counter(r.source for r in got)
    for source, n in sources.items():
        assert all(abs(mixture[s, source] - n / 8) <= 2 for s in range(8)), source


def test_repeatable_and_seeded(spark, documents):
    rows = [(i, "t", f"s{i % 3}") for i in range(300)]
    def order(seed, parts):
        return {r.doc_id: (r.shard, r.slot) for r in interleave(documents(rows, parts), seed=seed).collect()}
    assert order(1, 2) == order(1, 7)
    assert order(1, 2) != order(2, 2)


def test_small_and_repeated_tables(spark, documents):
    assert interleave(documents([(1, "a")]).where("doc_id > 1")).count() == 0
    got = interleave(documents([(1, "a"), (1, "a"), (None, None)])).collect()
    assert len(got) == 3 and len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}


def test_equals_a_plain_ranking(spark, documents):
    """One sort of everything in plain Python gives each row the same shard and slot."""
    rows = [(i * 13 % 997, f"t{i}", "hot" if i % 3 == 0 else None if i % 10 == 1 else f"s{i * i % 7}") for i in range(997)]
    table = documents(rows)
    by_source = {}
    for r in table.select("doc_id", "source", F.xxhash64(F.lit(17), "doc_id").alias("h")).collect():
        by_source.setdefault(r.source, []).append((r.h, r.doc_id))
    order = sorted(
        ((rank + 0.5) / len(members), h, source or "", doc_id)
        for source, members in by_source.items() for rank, (h, doc_id) in enumerate(sorted(members))
    )
    expected, slots = {}, Counter()
    for place, (_, _, _, doc_id) in enumerate(order):
        shard = place * 8 // len(order)
        expected[doc_id] = shard, slots[shard]
        slots[shard] += 1
    assert {r.doc_id: (r.shard, r.slot) for r in interleave(table).collect()} == expected
