"""Packed sequences: every id once, at the right place, with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from martforge.llm.packing import pack_documents, shortest_pack_first
from martforge.llm.tokenizing import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_one_by_one_give_the_ids_of_the_whole_text():
    rng = random.Random(5)
    bits = list("aZéÇßΣσİıñ1٣!'´<>|_-") + [
        " ", "\n", "\t", "\x0b", "\x0c", "\r", "\x85", "\xa0", " ", "\x1c", "́", "é", "'s", "'re",
        "日本", "😀", "<|endoftext|>", "\x00",
    ]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    pieces = WordTokenizer(TOKENIZER).encode([t.encode() for t in texts])
    assert [np.frombuffer(p, "<u4").tolist() for p in pieces] == [w.ids for w in whole]


def test_documents_can_be_rebuilt_from_sequences(spark, documents):
    rng = random.Random(6)
    words = ["one", "extraordinarily", "x1", "!!", "Été"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40, 130])))) for i in range(200)]
    rows += [(500, None), (501, "word " * 20_000), (7, rows[7][1]), (None, "one")]
    got = pack_documents(documents(rows), TOKENIZER, length=128).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for _, t in rows)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    rebuilt = []
    for pieces in by_doc.values():
        copies = sum(p.start == 0 for p in pieces)
        whole = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)[::copies])
        assert len(whole) == 4 * pieces[0].doc_tokens
        rebuilt += [whole] * copies
    assert sorted(rebuilt) == expected
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_histogram_packing_is_tight_and_complete():
    rng = random.Random(7)
    counts = {n: rng.randint(1, 40) for n in range(1, 2000)} | {4096: 17}
    used = defaultdict(int)
    placed = shortest_pack_first(counts, 4096).tolist()
    for (size, start, first, offset), after in zip(placed, placed[1:] + [[0, 0, 0, 0]]):
        end = after[1] if after[0] == size else counts[size]
        for sequence in range(first, first + end - start):
            assert used[sequence] == offset
            used[sequence] += size
    tokens = sum(n * c for n, c in counts.items())
    assert sum(used.values()) == tokens and max(used.values()) <= 4096
    assert tokens > 0.98 * 4096 * len(used)


def test_empty_table(spark, documents):
    assert pack_documents(documents([(1, "a")]).where("doc_id > 1"), TOKENIZER).count() == 0
