"""Removal of word passages that also stand in an earlier document.

A passage counts as repeated if ``window`` consecutive words of a document also stand in a
document with a smaller id. Every word of such a passage is removed; passages are judged on the
input, so removing one never uncovers or hides another.

Method (fixed-block anchors):

1. Each document is a reference, cut into blocks of ``(window + 1) // 2`` words that do not
   overlap. Any run of ``window`` words holds one whole block of its own document, so a repeat
   always contains an indexed block.
2. Every rolling run of block length, of every document, probes that index. What travels is a
   packed array of short hashes per (slice of the corpus, partition), not a row per word. A
   partition keeps its blocks in memory and streams the probes past them, and a probe is a hit
   if the smallest document holding the block is smaller than its own; pairs are never formed.
   Each slice first compares its own documents in the same way. Of a block that a third of the
   corpus contains, only the places that a slice can't decide itself meet in one partition: about
   those of its smallest and its largest document.
3. Hits are extended: the full windows around each hit and around each block that was hit are
   matched by 64-bit hash in the same way. Neighbouring matches overlap, and together they cover
   exactly the maximal repeats.

Hits and matches are stored tables in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import shuffle_partitions, stored
from martforge.llm.words import Words, mix, slices, window_hashes, window_starts, word_hashes, words_of
from martforge.operators.joins import lookup_join

PACKED = "part int, probe boolean, hashes binary, ids binary, positions binary"
MARKS = "doc_id long, referenced binary, repeated binary"
KEPT = "doc_id long, n_words long, n_removed long, kept_text string"
SLICE_BYTES = 8 << 20
PLACES_AT_ONCE = 4 << 20
Places = tuple[np.ndarray, np.ndarray, np.ndarray]  # hashes, documents and positions


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop repeated passages from ``docs`` (``doc_id`` long, ``text`` string; others are ignored).

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by one space), one
    row per input row. A null or blank text has no words and an empty kept_text. A row without a
    doc_id has no place in the order: it loses nothing and takes nothing from others. Rows that
    repeat a doc_id count as one document, of up to four billion words, and take nothing from each other.
    """
    docs = _placed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    named = docs.where(F.col("doc_id").isNotNull())
    parts = shuffle_partitions(docs)
    block = (window + 1) // 2

    anchors = named.mapInArrow(_anchors(block, parts), PACKED)
    hits = stored(_match(anchors, parts, np.uint32), "anchor-hits")
    around = named.join(_by_document(hits, parts), "doc_id").mapInArrow(_extensions(window, block, parts), PACKED)
    repeats = stored(_match(around, parts, np.uint64).where("probe"), "repeats")
    return docs.join(_by_document(repeats, parts), "doc_id", "left").mapInArrow(_keep(window), KEPT)


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the place at which a row's words start in its document.

    That is 0 but for ids with different texts, whose rows follow each other with room for every word.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    several = texts.groupBy("doc_id").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least != most")
    several = stored(several.select("doc_id"), "repeated-ids")
    n = several.count()
    if not n:
        return docs.withColumn("base", F.lit(0).cast("long"))
    several = several.withColumnRenamed("doc_id", "_id")
    texts = lookup_join(texts, several, ["doc_id"], ["_id"], "left_semi", small_rows=n).groupBy("doc_id", "hash").agg(F.max("size").alias("size"))
    before = Window.partitionBy("doc_id").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    bases = texts.select(
        F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), F.sum(F.coalesce("size", F.lit(0)) + 1).over(before).alias("_base")
    )
    placed = lookup_join(docs.withColumn("hash", F.xxhash64("text")), bases, ["doc_id", "hash"], ["_id", "_hash"], "left")
    return placed.select("doc_id", "text", F.coalesce("_base", F.lit(0)).cast("long").alias("base"))


def _by_document(marks: DataFrame, parts: int) -> DataFrame:
    """One row per document: the packed positions of its blocks that were hit, and of its hits."""
    return marks.repartitionById(parts, F.col("part")).mapInArrow(_gather, MARKS)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of an array, all lowest bytes first: high bytes of small numbers compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(packed: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _packed(
    part: np.ndarray, parts: int, probe: bool, hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack places (document and position) with their hashes into one row per partition, in order."""
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    hashes, ids, positions = hashes[order], ids[order], positions[order].astype(np.uint32)
    ends = np.cumsum(np.bincount(part, minlength=parts))
    rows: list[tuple] = []
    for p in np.flatnonzero(np.diff(ends, prepend=0)):
        cut = slice(ends[p - 1] if p else 0, ends[p])
        steps = np.diff(ids[cut], prepend=0)
        rows.append((int(p), probe, hashes[cut].tobytes(), _planes(steps), _planes(positions[cut])))
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), *[pa.binary()] * 3))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "probe", "hashes", "ids", "positions"])


def _unpacked(ids: bytes, positions: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_from_planes(ids, np.int64)), _from_planes(positions, np.uint32)


def _document_part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _occurrences(blocks: Places, probes: Places, parts: int, width: type, both: bool = True) -> Iterator[pa.RecordBatch]:
    """A slice's places of runs of words, for the partition that their hash names.

    Hits within the slice are settled here and go to the partition of their document, without a hash. Per
    hash, one place of the smallest document and one of the largest travel on to settle those of other slices.
    Without ``both``, only the probes' hits are of use.
    """
    settled = [np.zeros(len(places[0]), dtype=bool) for places in (blocks, probes)]
    if len(blocks[0]):
        index = _Index(*blocks)
        found, group = index.probe(*probes[:2])
        settled[1][found] = True
        last = np.flatnonzero(index.largest[group] == probes[1][found])
        settled[1][found[last[np.unique(group[last], return_index=True)[1]]]] = False
        settled[0][:] = index.hit()
        settled[0][index.first] = False
    for probe, done, (hashes, ids, positions) in zip((False, True), settled, (blocks, probes)):
        left = ~done
        part = ((hashes[left] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        yield from _packed(part, parts, probe, hashes[left].astype(width), ids[left], positions[left])
        if probe or both:
            yield from _hits(ids[done], positions[done], probe, parts)


def _hits(ids: np.ndarray, positions: np.ndarray, probe: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Places for the partition of their document."""
    if len(ids):
        yield from _packed(_document_part(ids, parts), parts, probe, np.empty(len(ids), "V0"), ids, positions)


def _anchors(block: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks (every ``block``-th run of words) and probes (every run) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            words = words_of(piece.column("text"))
            start = window_starts(words, block)
            hashes = window_hashes(word_hashes(words), block)[start]
            ids = piece.column("doc_id").to_numpy()[words.row[start]]
            fixed = words.position[start] % block == 0
            position = words.position[start] + piece.column("base").to_numpy()[words.row[start]]
            blocks = hashes[fixed], ids[fixed], position[fixed]
            yield from _occurrences(blocks, (hashes, ids, position), parts, np.uint32)

    return run


def _match(occurrences: DataFrame, parts: int, width: type) -> DataFrame:
    """Probes whose hash a smaller document indexed, and the indexed places that were so hit."""
    return (
        occurrences.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("probe")
        .mapInArrow(_match_partition(parts, width), PACKED)
    )


def _match_partition(parts: int, width: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hits(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if found:
            yield from _hits(*(np.concatenate(x) for x in zip(*found)), True, parts)
            found.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        index = None
        for one in (b.slice(i, 1) for b in batches for i in range(len(b))):
            row = one.to_pylist()[0]
            if not row["hashes"]:  # settled before
                yield one
                continue
            places = np.frombuffer(row["hashes"], width), *_unpacked(row["ids"], row["positions"])
            if not row["probe"]:  # these come first
                indexed.append(places)
                continue
            if index is None:
                if not indexed:
                    continue
                index = _Index(*(np.concatenate(x) for x in zip(*indexed)))
                indexed.clear()
            hit = index.probe(*places[:2])[0]
            found.append((places[1][hit], places[2][hit]))
            if sum(len(ids) for ids, _ in found) > PLACES_AT_ONCE:
                yield from hits(found)
        yield from hits(found)
        if index is not None:
            hit = np.flatnonzero(index.hit())
            hit = hit[np.argsort(index.ids[hit], kind="stable")]
            yield from _hits(index.ids[hit], index.positions[hit], False, parts)

    return run


class _Index:
    """Indexed places by hash, with the smallest document per hash and the largest that hit it."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray) -> None:
        self.ids, self.positions = ids, positions
        order = np.lexsort((ids, hashes))
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] ^ hashes.dtype.type(1)))
        self.first = order[first]  # one place of the smallest document
        self.hashes, self.smallest = hashes[first], ids[self.first]
        self.group = np.empty(len(hashes), np.int64)
        self.group[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(hashes)))
        self.largest = self.smallest.copy()
        # Most probes miss; a small table on the low bits turns them away without a search.
        self.low = hashes.dtype.type((1 << 22) - 1)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.hashes & self.low] = True

    def probe(self, hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which probes a smaller document indexed, and the number of the hash each shares with it."""
        maybe = np.flatnonzero(self.seen[hashes & self.low])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        found = (self.hashes[at] == hashes[maybe]) & (self.smallest[at] < ids[maybe])
        maybe, at = maybe[found], at[found]
        np.maximum.at(self.largest, at, ids[maybe])
        return maybe, at

    def hit(self) -> np.ndarray:
        """Whether some larger document repeats each indexed place."""
        return self.ids < self.largest[self.group]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the places of a partition's documents into one row per document."""
    places = [(p["probe"], *_unpacked(p["ids"], p["positions"])) for b in batches for p in b.to_pylist()]
    if not places:
        return
    ids, positions = (np.concatenate(x) for x in zip(*[p[1:] for p in places]))
    probe = np.repeat([p[0] for p in places], [len(p[1]) for p in places])
    order = np.lexsort((probe, ids))
    ids, positions, probe = ids[order], positions[order], probe[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    ends = np.append(first[1:], len(ids))
    middle = ends - np.add.reduceat(probe.astype(np.int64), first)  # probes stand last
    for at in range(0, len(first), 10_000):
        spans = list(zip(first[at: at + 10_000], middle[at: at + 10_000], ends[at: at + 10_000]))
        columns = [
            pa.array(ids[first[at: at + 10_000]]),
            pa.array([positions[a:m].tobytes() for a, m, _ in spans], pa.binary()),
            pa.array([positions[m:z].tobytes() for _, m, z in spans], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "referenced", "repeated"])


def _places(words: Words, column: pa.Array, base: np.ndarray) -> np.ndarray:
    """Word indexes of the packed positions of each row of ``column``, but for those of other rows of its document."""
    packed = column.to_pylist()
    rows = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
    position = np.frombuffer(b"".join(packed), np.uint32).astype(np.int64) - base[rows]
    places = words.first[rows] + position
    return places[(position >= 0) & (places < words.first[rows + 1])]


def _extensions(
    window: int, block: int, parts: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The full windows that contain a hit, and those that contain an indexed block that was hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            words = words_of(piece.column("text"))
            hashes = window_hashes(word_hashes(words), window)
            whole = np.zeros(len(words.row), dtype=bool)
            whole[window_starts(words, window)] = True
            ids, base = piece.column("doc_id").to_numpy(), piece.column("base").to_numpy()
            position = words.position + base[words.row]
            around = []
            for name in ("referenced", "repeated"):
                places = _places(words, piece.column(name), base)
                near = np.zeros(len(whole), dtype=bool)
                for back in range(window - block + 1):
                    at = places - back
                    near[at[at >= words.first[words.row[places]]]] = True
                start = np.flatnonzero(near & whole)
                around.append((hashes[start], ids[words.row[start]], position[start]))
            yield from _occurrences(*around, parts, np.uint64, both=False)

    return run


def _keep(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the repeated windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            total, removed, kept = [], [], []
            for text, base, repeated in zip(piece.column("text"), piece.column("base").to_pylist(), piece.column("repeated").to_pylist()):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if repeated:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start = np.unique(np.frombuffer(repeated, np.uint32)).astype(np.int64) - base
                    start = start[(start >= 0) & (start <= len(words) - window)]
                    edges[start] += 1
                    edges[start + window] -= 1
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run
