"""Conversation repair against a search through every way to edit a conversation. All turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martforge.llm import conversation_repair as cr
from martforge.llm.conversation_repair import Repair, conversation_digests, plan_repairs, repair

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def every_way(turns):
    """Cost, letters and speakers of all edits with at most three inserts in a row."""
    ways = [(0, "", "")]

    def with_inserts(ways):
        out = list(ways)
        for _ in range(3):
            ways = [(c + 5, e + "I", s + role) for c, e, s in ways for role in "ua"]
            out += ways
        return out

    for initial, fault in turns:
        after = []
        for cost, edits, said in with_inserts(ways):
            after.append((cost + 2, edits + "D", said))
            if fault not in (cr.BLANK, cr.DUPLICATE):
                more = 5 if fault == cr.TRUNCATED else 0
                after.append((cost + more, edits + "K", said + initial))
                after += [(cost + more + 1, edits + "R", said + role) for role in "ua"]
        # What can't be the beginning of a sound conversation never becomes one.
        ways = [w for w in after if re.fullmatch("(s?(ua)*u?)?", w[2])]
    return [w for w in with_inserts(ways) if SOUND.fullmatch(w[2])]


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_and_alphabetically_first(seed):
    rng = random.Random(seed)
    for _ in range(80):
        turns = [(rng.choice("suuuaaax "), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 4))]
        work, letters = Repair(), b""
        for turn in turns:
            work.turn(*turn)
            letters += work.settled()
        cost, rest = work.end()
        assert (cost, (letters + rest).decode()) == min(w[:2] for w in every_way(turns)), turns


def test_settled_edits_leave_memory():
    work, left = Repair(), 0
    for i in range(50_000):
        work.turn("ua"[i % 2], cr.TRUNCATED if i % 97 == 0 else cr.NO_FAULT)
        work.settled()
        nodes = [node for _, _, node in work.survivors.values()]
        left = max(left, sum(len(n.edits) for n in nodes))
    assert left < 100


def plain_repair(turns):
    """What the operator says about one conversation, told turn by turn."""
    seen, marked = set(), []
    for number, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        fault = cr.BLANK if not said else cr.DUPLICATE if (role, text) in seen else cr.NO_FAULT if said[-1] in ".!?" else cr.TRUNCATED
        seen.add((role, text))
        marked.append((role[:1], fault))
    cost, edits, speakers = min(every_way(marked))
    lines, at, left = [], 0, iter(turns)
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[speakers[at]]}:{text}")
            at += 1
    numbers = {n for n, _, _ in turns if n is not None}
    pairs = [a[0] + b[0] for a, b in zip(marked, marked[1:])]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": sum(f == cr.BLANK for _, f in marked), "duplicate": sum(f == cr.DUPLICATE for _, f in marked),
        "truncated": sum(f == cr.TRUNCATED for _, f in marked), "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost, "edits": edits, "sha256": sha256("\n".join(lines).encode()).hexdigest() if lines else None,
    }


def test_whole_conversations(spark, monkeypatch):
    rng = random.Random(5)
    texts = ["Hello.", "Yes!", "No", " ", "", "Why?\n", "So then", "Fine. ", None]
    conversations = {}
    for conv_id in range(60):
        numbers = sorted(rng.sample(range(9), rng.randint(1, 4)))
        if conv_id % 7 == 0:
            numbers[0] = None
        turns = [(n, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for n in numbers]
        if conv_id % 3 == 0:
            turns.insert(1, turns[0])  # logged twice
        conversations[conv_id] = turns
    rows = [(c, *t) for c, turns in conversations.items() for t in turns] + [(None, 1, "user", "Lost.")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS).repartition(5).withColumn("kind", F.lit("x")).withColumn("part", F.lit(7))
    plans = plan_repairs(frame)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair(frame, plans)).collect()}
    got = {r.conv_id: r.asDict() | {"sha256": digests.get(r.conv_id)} for r in plans.collect()}
    assert set(got) == set(conversations)
    for conv_id, turns in conversations.items():
        expected = plain_repair([(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns])
        assert {k: got[conv_id][k] for k in expected} == expected, turns


def test_long_conversation_and_empty_table(spark):
    n = 1_100_000
    frame = spark.range(n).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat("id", F.lit(".")).alias("text"),
    )
    plans = plan_repairs(frame)
    rows = plans.orderBy("part").collect()
    assert len(rows) == 2 and "".join(r.edits for r in rows) == "K" * n and sum(r.cost + r.illegal + r.gaps for r in rows) == 0
    assert repair(frame, plans).where("edit = 'K'").count() == n
    assert plan_repairs(frame.limit(0)).count() == repair(frame.limit(0), plans.limit(0)).count() == 0
