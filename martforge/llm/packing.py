"""Packing of token sequences of any length into training sequences of one length.

Documents longer than a sequence are cut; what is left is packed by shortest-pack-first over the
histogram of lengths. Lengths are placed longest first, each into the shortest packs it fits
into. Packs with the same content so far form one run of sequence numbers, so the work depends
on the sequence length, not on the corpus: the driver sees only how often each length occurs.
Every placement says "pieces number a to b of length n go to sequences c and on, at this
offset"; pieces are then numbered within their length and look their placement up.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.ranks import with_rank
from martforge.llm.storage import shuffle_partitions, stored
from martforge.llm.tokenizing import word_tokenizer
from martforge.llm.words import slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, keep_ids: bool = True
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and pack them into sequences.

    One row per piece: doc_id, start (ids of its document before it), length, ids_crc32 and ids
    (little-endian unsigned 32-bit; null unless ``keep_ids``), doc_tokens, sequence_id and offset
    (its place in the sequence). ``tokenizer`` is a ``tokenizers`` file that every executor can
    read. A null or blank text is the end id alone; rows that repeat are packed as often as they
    occur; a null doc_id is kept.
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer, length, end_id, keep_ids), PIECES
    )
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    return pieces.join(place(pieces, length), "piece").drop("piece")


def place(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """piece, sequence_id and offset for a stored table of pieces: piece (unique), doc_id, start and length.

    Ids stay where they are: only these few numbers are sorted and looked up.
    """
    counts = dict(pieces.groupBy("length").count().collect())  # at most ``length`` rows
    placements = shortest_pack_first(counts, length)
    numbered = with_rank(
        pieces.select("piece", "length", F.xxhash64("doc_id", "start").alias("_key")),
        ["length"], ["_key", "piece"],
        F.floor((F.col("_key") / 2.0**64 + 0.5) * shuffle_partitions(pieces)), "number",
    )
    return numbered.mapInArrow(_look_up(placements), "piece long, sequence_id long, offset long")


def shortest_pack_first(counts: dict[int, int], length: int) -> np.ndarray:
    """Place ``counts`` pieces per length; rows of (length, first piece, first sequence, offset)."""
    free: list[tuple[int, int, int]] = []  # (-free space, first sequence, how many) of packs filled alike
    placements, sequences = [], 0
    for size in sorted(counts, reverse=True):
        done, todo = 0, counts[size]
        while todo:
            if free and -free[0][0] >= size:
                space, first, n = heapq.heappop(free)
                space = -space
            else:  # no open pack has room: open as many as this length can fill
                space, first, n = length, sequences, -(-todo // (length // size))
                sequences += n
            used = min(n, todo)
            placements.append((size, done, first, length - space))
            heapq.heappush(free, (size - space, first, used))
            if used < n:
                heapq.heappush(free, (-space, first + used, n - used))
            done, todo = done + used, todo - used
    return np.array(placements, np.int64).reshape(-1, 4)


def _pieces(
    tokenizer: str, length: int, end_id: int, keep_ids: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        for piece in (p for b in batches for p in slices(b, "text")):
            texts = [(t or "").encode() for t in piece.column("text").to_pylist()]
            rows = []
            for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                for start in range(0, len(ids), 4 * length):
                    cut = ids[start: start + 4 * length]
                    kept = cut if keep_ids else None
                    rows.append((doc_id, start // 4, len(cut) // 4, zlib.crc32(cut), len(ids) // 4, kept))
            types = [pa.int64()] * 5 + [pa.binary()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _look_up(placements: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find each numbered piece's placement: the last one of its length that starts at or before it."""
    by_length: dict[int, np.ndarray] = {}
    if len(placements):
        cuts = np.flatnonzero(np.diff(placements[:, 0])) + 1
        by_length = {int(rows[0, 0]): rows for rows in np.split(placements, cuts)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            order = np.argsort(sizes, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
                rows = by_length[int(sizes[some[0]])]
                at = np.searchsorted(rows[:, 1], numbers[some], side="right") - 1
                sequence[some] = rows[at, 2] + numbers[some] - rows[at, 1]
                offset[some] = rows[at, 3]
            columns = [batch.column("piece"), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "sequence_id", "offset"])

    return run
