"""Token sequences in training order, as binary files that are read from front to back.

Method:

1. Documents are tokenized and joined into one stream per input partition, which is cut into
   sequences of one length; only the last one of a partition is padded.
2. A keyed permutation gives every sequence its slot in the training order: a Feistel network over
   the sequence numbers, applied again (cycle-walking) while it leaves their range. It needs no
   shuffled table of positions, and the same key always gives the same order.
3. Sequences go to the partition of their slot range, which writes them as one shard, in order
   and each at a fixed stride. A reader finds any slot by arithmetic, so training resumes where
   it stopped.

A shard is written under a name of its own and then renamed, so a task that runs twice leaves one
whole shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.tokenizing import word_tokenizer
from martforge.llm.words import mix, slices

SEQUENCES = "ids binary, pieces array<struct<doc_id: long, start: long, length: long, offset: long>>"
INDEX = "doc_id long, start long, length long, slot long, offset long, shard long"
PIECES = pa.list_(pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset")]))
# monotonically_increasing_id holds the partition above these bits.
ROW_BITS = 33


@dataclass(frozen=True)
class TokenFiles:
    """A folder of shards: ``per_shard`` sequences each (the last may hold fewer) of ``length`` ids.

    Ids take ``width`` bytes, little-endian. The folder is a path or URI that pyarrow can open on
    every machine.
    """

    folder: str
    length: int = 4096
    per_shard: int = 1 << 13
    width: int = 2

    def read(self, slot: int = 0) -> Iterator[np.ndarray]:
        """Sequences in training order, from ``slot`` to the end."""
        files, root = FileSystem.from_uri(self.folder)
        stride = self.length * self.width
        shard, skip = divmod(slot, self.per_shard)
        while files.get_file_info(path := f"{root}/{self.name(shard)}").is_file:
            with files.open_input_file(path) as shard_file:
                shard_file.seek(skip * stride)
                while ids := shard_file.read(stride):
                    yield np.frombuffer(ids, f"<u{self.width}")
            shard, skip = shard + 1, 0

    @staticmethod
    def name(shard: int) -> str:
        return f"shard-{shard:08d}.bin"


def write_token_files(docs: DataFrame, tokenizer: str, files: TokenFiles, key: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``files`` and return where each piece of each document lies.

    Columns: doc_id, start (ids of its document before the piece), length, slot (its sequence's
    place in the training order, gapless from 0), offset (in the sequence) and shard. Every document
    ends with ``end_id``, which also pads. A null or blank text is that id alone; repeated rows are
    written as often as they occur; a null doc_id is kept. An empty table writes no file.
    """
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sequences(tokenizer, files, end_id), SEQUENCES
    )
    cut = stored(cut.withColumn("place", F.monotonically_increasing_id()), "sequences")
    part = F.shiftright("place", ROW_BITS)
    # One row per input partition, of which a job has no more than its driver tracks anyway.
    sizes = cut.groupBy(part.alias("part")).count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    total = cut.count()
    number = F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    ordered = (
        cut.join(F.broadcast(before), part == before["part"])
        .select("ids", "pieces", _slots(total, key)(number).alias("slot"))
        .withColumn("shard", F.expr(f"slot div {files.per_shard}"))
        .repartitionById(-(-total // files.per_shard) or 1, F.col("shard").cast("int"))
        .sortWithinPartitions("slot")
    )
    return stored(ordered.mapInArrow(_write(files), INDEX), "sequence-index")


def _sequences(
    tokenizer: str, files: TokenFiles, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind, length = f"<u{files.width}", files.length

    def batch(rows: list[tuple[bytes, list[tuple[int, ...]]]]) -> pa.RecordBatch:
        ids, pieces = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(pieces, PIECES)], ["ids", "pieces"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        if words.tokenizer.get_vocab_size() > 256**files.width:
            raise ValueError(f"ids of this tokenizer don't fit into {files.width} bytes")
        ids, pieces, filled, rows = [], [], 0, []
        for some in (p for b in batches for p in slices(b, "text")):
            texts = [(t or "").encode() for t in some.column("text").to_pylist()]
            for doc_id, found in zip(some.column("doc_id").to_pylist(), words.encode(texts)):
                found = np.append(np.frombuffer(found, "<u4"), end_id).astype(kind)
                start = 0
                while start < len(found):
                    piece = found[start: start + length - filled]
                    ids.append(piece)
                    pieces.append({"doc_id": doc_id, "start": start, "length": len(piece), "offset": filled})
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        rows.append((_packed(ids), pieces))
                        ids, pieces, filled = [], [], 0
            if rows:
                yield batch(rows)
                rows = []
        if filled:
            ids.append(np.full(length - filled, end_id, kind))
            yield batch([(_packed(ids), pieces)])

    return run


def _packed(ids: list[np.ndarray]) -> bytes:
    """A sequence as it is stored and shuffled: compressed once, far better than files or shuffles do it."""
    return pa.Codec("zstd", compression_level=3).compress(np.concatenate(ids).tobytes(), asbytes=True)


def permuted(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Each number below ``size`` under a permutation of them all that ``key`` chooses."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    turns = np.frombuffer(blake2b(key.encode()).digest(), "<u8")
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for turn in turns:
            left, right = right, left ^ (mix(right ^ turn) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slots(size: int, key: str) -> Callable:
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), size, key))

    return slot


def _write(files: TokenFiles) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a partition's sequences, which come in order, and list their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                store, root = FileSystem.from_uri(files.folder)
                store.create_dir(root)
                final = f"{root}/{files.name(batch.column('shard')[0].as_py())}"
                own = f"{final}.{uuid.uuid4().hex}"
                out = store.open_output_stream(own)
            for ids in batch.column("ids"):
                out.write(pa.decompress(ids.as_buffer(), files.length * files.width, "zstd"))
            pieces, row = batch.column("pieces").flatten(), batch.column("pieces").value_parent_indices()
            doc_id, start, length, offset = pieces.flatten()
            slot, shard = batch.column("slot").take(row), batch.column("shard").take(row)
            columns = [doc_id, start, length, slot, offset, shard]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "slot", "offset", "shard"])
        if out is not None:
            out.close()
            store.move(own, final)

    return run
