"""Token files in training order: the exact round trip, and the order itself."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm.queries import word_tokenizer_file
from martforge.llm.token_files import TokenFiles, permuted, write_token_files
from martforge.llm.tokenizing import word_tokenizer

END = 49407


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_order_is_a_permutation(size):
    numbers = np.arange(size)
    first, second = permuted(numbers, size, "a"), permuted(numbers, size, "b")
    assert sorted(first) == sorted(second) == list(numbers)
    assert size < 17 or (first != second).any() and (first != numbers).any()
    assert (permuted(numbers, size, "a") == first).all()


def test_round_trip(spark, documents, tmp_path):
    rows = [(i, f"some words of text {i} " * (i % 7)) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "long " * 3000), (None, "no id"), (5, rows[5][1])]
    docs = documents(rows).withColumn("slot", F.lit("clash"))
    files = TokenFiles((tmp_path / "out").as_uri(), length=64, per_shard=7)
    index = write_token_files(docs, word_tokenizer_file(), files, "k", END).collect()
    stored = list(files.read())
    assert {r.slot for r in index} == set(range(len(stored)))
    assert all(r.shard == r.slot // 7 for r in index)
    texts = {}
    for r in sorted(index, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).append((r.start, stored[r.slot][r.offset: r.offset + r.length]))
    encode = word_tokenizer(word_tokenizer_file()).encode
    for doc_id, text in rows:
        want = [*np.frombuffer(encode([(text or "").encode()])[0], "<u4"), END]
        got = np.concatenate([ids for _, ids in texts[doc_id]])
        assert list(got) == want * (2 if doc_id == 5 else 1) or doc_id == 5 and sorted(got) == sorted(want * 2)
    used = sum(r.length for r in index)
    assert sum((s != END).sum() for s in stored) + len(rows) == used
    # Reading resumes at any slot, and no unfinished file is left.
    for slot in (0, 6, 7, 20, len(stored)):
        assert [s.tolist() for s in files.read(slot)] == [s.tolist() for s in stored[slot:]]
    assert all(p.suffix == ".bin" for p in (tmp_path / "out").iterdir())


def test_empty_table(spark, documents, tmp_path):
    files = TokenFiles(str(tmp_path / "none"))
    assert write_token_files(documents([(1, "x")]).where("doc_id > 1"), word_tokenizer_file(), files, "k", END).count() == 0
    assert list(files.read()) == []
