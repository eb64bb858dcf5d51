"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from martforge.llm import simhash
from martforge.llm.components import connected_components
from martforge.llm.simhash import keep_one_per_group, linked, near_duplicate_groups


def smallest_reachable(nodes, pairs):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(8)
    rows = [(900, None), (901, " \n"), (902, "Ab"), (903, "aB"), (904, "É x")]
    for i in range(40):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, 150))]
        for copy in range(rng.randint(1, 4)):
            rows.append((i + 100 * copy, " ".join(words)))
            words[rng.randrange(len(words))] = "other"
    prints = {i: plain_fingerprint(t) for i, t in rows}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = smallest_reachable(prints, pairs)
    got = near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert 45 < len(set(expected.values())) < len(rows)
    kept = keep_one_per_group(documents(rows)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected.values()))


@pytest.mark.parametrize("frontier", [50, 1 << 20])
def test_index_finds_every_link_within_a_field(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "NODES_AT_ONCE", frontier)
    rng = random.Random(9)
    for low, width in simhash._fields(4):
        centres = [rng.getrandbits(64) for _ in range(12)]
        prints = {0, 2**64 - 1}
        while len(prints) < 700:
            value = rng.choice(centres)
            for _ in range(rng.randint(0, 7)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
        prints = sorted(prints)
        field = [(p >> low) % (1 << width) for p in prints]
        pairs = [
            (i, j)
            for i in range(len(prints))
            for j in range(i)
            if field[i] == field[j] and (prints[i] ^ prints[j]).bit_count() <= 4
        ]
        expected = smallest_reachable(range(len(prints)), pairs)
        a, b = linked(np.array(prints, np.uint64), low, width, 4)
        assert smallest_reachable(range(len(prints)), zip(a.tolist(), b.tolist())) == expected


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(10)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    rest = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    pairs = chain + star + rest + [(5000, 5000), (-3, 2500)]
    rng.shuffle(pairs)
    got = connected_components(spark.createDataFrame(pairs + [(1, None)], "a long, b long")).collect()
    expected = smallest_reachable({n for p in pairs for n in p}, pairs)
    linked_nodes = {n for a, b in pairs if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: expected[n] for n in linked_nodes}
    assert len(got) == len(linked_nodes)


def test_small_and_repeated_tables(spark, documents):
    assert near_duplicate_groups(documents([(1, "a")]).where("doc_id > 1")).count() == 0
    got = near_duplicate_groups(documents([(2, "a"), (2, "a"), (None, "a"), (None, "b c d e f"), (3, "q r s t")])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 2), (2, 2), (2, 2), (3, 3)]
