"""Byte-level BPE: texts to token ids and back to the same bytes.

The ``tiktoken`` library does the merging, by a local file of ranks. It is given long texts in parts,
cut where no token can span the cut: the split pattern never joins a white-space character to what
stands before it, so a text may be cut between any other character and white space. A very long run
of white space, which overflows the library's pattern matcher, is handed over as the one piece that
the pattern would make of it.

Ids are little-endian unsigned 32-bit integers. Decoding gives bytes, as a cut through a list of ids
may leave half a character.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import slices

# How texts are split before merging: short endings, words, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters of Unicode's White_Space property, which the pattern's \s stands for.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART_CHARS = 1 << 16
LONG_BLANKS = re.compile(f"[{BLANK}]{{10000,}}")
BEFORE_BLANK = re.compile(f"[^{BLANK}](?=[{BLANK}])")
# Ids that are decoded or digested at once.
SOME_IDS = 1 << 18


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, n_tokens and ids of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``ranks`` is a ``tiktoken`` rank file that every executor can read. There are no special tokens:
    their strings are ordinary text. A null or empty text has no ids. Repeated rows and rows without
    a doc_id are encoded like any other.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(ranks, pattern), "doc_id long, n_tokens long, ids binary"
    )


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (with a column ids) and the bytes its ids stand for, as ``decoded``; null ids give null.

    An existing column of that name is replaced.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(ranks), encoded.withColumn("decoded", F.col("ids")).schema)


def ids_sha256(ids: Column | str) -> Column:
    """SHA-256, in lower-case hex, of the decimal ids joined by commas."""

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([_digest(i) for i in ids], pa.string())

    return digest(ids)


@lru_cache(maxsize=2)
def encoding(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The worker's encoding for a rank file."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encode(text: str, by: tiktoken.Encoding) -> np.ndarray:
    """The ids of one text of any length."""
    if len(text) <= PART_CHARS:
        return by.encode_to_numpy(text, disallowed_special=())
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank before a word or sign belongs to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [by.encode_to_numpy(part, disallowed_special=()) for part in _parts(text, at, run.start())]
        ids.append(np.array(by._encode_single_piece(text[run.start(): end]), np.uint32))
        at = end
    ids += [by.encode_to_numpy(part, disallowed_special=()) for part in _parts(text, at, len(text))]
    return np.concatenate(ids)


def _parts(text: str, start: int, end: int) -> Iterator[str]:
    """``text[start:end]`` in parts of about ``PART_CHARS``, each but the first starting with white space."""
    while start < end:
        cut = BEFORE_BLANK.search(text, start + PART_CHARS, end)
        stop = cut.end() if cut else end
        yield text[start:stop]
        start = stop


def _encode(ranks: str, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = encoding(ranks, pattern)
        for some in (p for b in batches for p in slices(b, "text")):
            ids = [encode(text.as_py() or "", by).astype("<u4") for text in some.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("doc_id"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.tobytes() for i in ids], pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids"],
            )

    return run


def _decode(ranks: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = encoding(ranks)
        for batch in batches:
            # A row's bytes are not much longer than its ids, so a few rows at a time bound the memory.
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                decoded = [
                    None if not ids.is_valid else b"".join(by.decode_bytes(part.tolist()) for part in _some_ids(ids))
                    for ids in some.column("ids")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(decoded, pa.binary())], [*some.schema.names, "decoded"]
                )

    return run


def _some_ids(ids: pa.Scalar) -> Iterator[np.ndarray]:
    found = np.frombuffer(ids.as_buffer(), "<u4")
    for at in range(0, len(found), SOME_IDS):
        yield found[at: at + SOME_IDS]


def _digest(ids: pa.Scalar) -> str | None:
    if not ids.is_valid:
        return None
    digest, comma = hashlib.sha256(), ""
    for part in _some_ids(ids):
        digest.update((comma + ",".join(map(str, part.tolist()))).encode())
        comma = ","
    return digest.hexdigest()
