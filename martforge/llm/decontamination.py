"""Find benchmark items inside training documents, edited copies included.

Method:

1. A copy that repeats enough of an item may miss some of its words, but only so many. If k words
   may be missing, any k + 3 words of the item include three that every copy has. Each item
   is looked for by its k + 3 rarest words, wherever and however often they stand.
2. A scan of the corpus aligns each passage that has three of them with its item word by word
   (Smith-Waterman: 2 for an equal word, -1 for a changed, missing or extra one). The item is found
   if the best alignment repeats enough of its words.

Which words are rare is counted over the whole corpus in a scan of its own. This decides only how many
passages are aligned, as any choice of k + 3 words finds the same copies.

Items are the query set: they go to the executors in blocks of bounded size, and a larger benchmark
takes more scans. Words are compared in lower case, without punctuation; in scripts without blanks between
words, such as Chinese, Japanese and Thai, every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import slices, word_hashes, words_of

LEAST_WORDS = 5
# Of the words an item is looked for by, so many stand in every copy.
TOGETHER = 3
# Scripts that are written without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNPARTED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"
FOUND = "doc_id long, item_id long, similarity double, start_word long"
EQUAL, CHANGED = 2, -1
# An alignment's score, how many words it repeats and where it starts, in one number.
SCORE, REPEATED = 1 << 40, 1 << 20


def find_items(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, block_bytes: int = 4 << 20
) -> DataFrame:
    """Items found in documents: doc_id, item_id, similarity and start_word.

    ``similarity`` is the share of the item's words that the passage repeats in order. One row per
    pair of document row and item (its best passage). Null texts hold and match nothing, nor do
    items of fewer than five words; rows without an id are reported with a null one. Changed words may
    stand anywhere in a copy. One that extra words make over half as long again as its item may be
    judged by a part of it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain(F.col("text")).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), _plain(F.col("text")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for k in range(blocks):
        some = Items.of([(r.item_id, r.text) for r in items.where(block == k).collect()])
        rare = some.rarest(word_counts(texts, some), similarity)
        found.append(texts.mapInArrow(_align(rare, similarity), FOUND))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item was found; rows without a doc_id can't be named and stay."""
    found = find_items(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")


def word_counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often each word of the items stands in all texts, by hash; words that no text holds are left out."""
    counts = texts.select("text").mapInArrow(_count(items.seeds), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    return {r.seed: r.n for r in counts.collect()}  # at most one row per word of the items


def _plain(text: Column) -> Column:
    """Words in lower case between blanks. Scripts that don't part words have each character for a word."""
    text = F.when(text.rlike(UNPARTED), F.regexp_replace(text, f"({UNPARTED})", " $1 ")).otherwise(text)
    return F.lower(F.regexp_replace(text, "[^\\p{L}\\p{N}]+", " "))


@dataclass(frozen=True)
class Items:
    """Items as word hashes, and the words to look for: hash, item and position, ordered by hash."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Items:
        found = words_of(pa.array([text for _, text in rows], pa.string()))
        hashes = word_hashes(found)
        order = np.argsort(hashes, kind="stable")
        order = order[np.diff(found.first)[found.row[order]] >= LEAST_WORDS]
        words = np.split(hashes, found.first[1:-1]) if rows else []
        return cls([i for i, _ in rows], words, hashes[order], found.row[order], found.position[order])

    @property
    def lengths(self) -> np.ndarray:
        return np.array([len(w) for w in self.words], np.int64)

    def missing(self, similarity: float) -> np.ndarray:
        """How many of each item's words a copy may lack."""
        return np.clip(np.floor(self.lengths * (1 - similarity) + 1e-6).astype(np.int64), 0, np.maximum(self.lengths - 1, 0))

    def together(self, similarity: float) -> np.ndarray:
        """How many of the words to look for every copy has."""
        return np.minimum(TOGETHER, self.lengths - self.missing(similarity))

    def rarest(self, counts: dict[int, int], similarity: float) -> Items:
        """Look only for the rarest words of each item, as many as no copy can do without."""
        n = np.array([counts.get(int(s), 0) for s in self.seeds.view(np.int64)], np.int64)
        order = np.lexsort((self.position, n, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        keep = np.sort(order[rank < (self.missing(similarity) + self.together(similarity))[item]])
        return Items(self.ids, self.words, self.seeds[keep], self.item[keep], self.position[keep])


def _count(seeds: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word stands in the texts."""
    seeds = np.unique(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(seeds), np.int64)
        for piece in (p for b in batches for p in slices(b, "text")):
            at, _ = _find(seeds, word_hashes(words_of(piece.column("text"))))
            counts += np.bincount(at, minlength=len(seeds))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seeds[some].view(np.int64)), pa.array(counts[some])], ["seed", "n"])

    return run


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each hash in the sorted ``known``, and which hashes are known."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.uint64((1 << 22) - 1)
    seen = np.zeros(1 << 22, dtype=bool)
    seen[known & low] = True
    maybe = np.flatnonzero(seen[hashes & low])
    at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    equal = known[at] == hashes[maybe]
    return at[equal], maybe[equal]


def _align(items: Items, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    lengths, together = items.lengths, items.together(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text")):
            words = words_of(piece.column("text"))
            hashes = word_hashes(words)
            first, where = _find(items.seeds, hashes)
            if not len(where):
                continue
            # A word may stand in several items, and more than once in one.
            many = np.searchsorted(items.seeds, items.seeds[first], side="right") - first
            seed = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            place = np.repeat(where, many)
            near = _near(items.item[seed], words.row[place], place, _width(lengths), together)
            seed, place = seed[near], place[near]
            item, row = items.item[seed], words.row[place]
            # Passages start at every half item length, so copies of an item in one text stay apart.
            step = np.maximum(lengths[item] // 2, 1)
            begin = (place - words.first[row] - items.position[seed]) // step
            passages = np.unique(np.stack([item, row, begin]), axis=1)
            rows = []
            for i in np.unique(passages[0]):
                _, row, begin = passages[:, passages[0] == i]
                share, at = _aligned(items.words[i], hashes, words.first[row], words.first[row + 1], begin)
                best = np.lexsort((at, -share, row))
                best = best[np.diff(row[best], prepend=-1) != 0]
                best = best[share[best] >= similarity]
                ids = piece.column("doc_id").take(pa.array(row[best])).to_pylist()
                rows += [(d, items.ids[i], s, a) for d, s, a in zip(ids, share[best].tolist(), at[best].tolist())]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "start_word"])

    return run


def _near(item: np.ndarray, row: np.ndarray, place: np.ndarray, width: np.ndarray, together: np.ndarray) -> np.ndarray:
    """Which found words stand close to enough others of their item, by index."""
    order = np.lexsort((place, item))
    item, row, place = item[order], row[order], place[order]
    # A word that the item has twice is found twice at its place, but counts once.
    new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    each = np.diff(new, append=len(item))
    item, row, place = item[new], row[new], place[new]
    first = np.arange(len(item))
    last = first + together[item] - 1
    first, last = first[last < len(item)], last[last < len(item)]
    same = (item[first] == item[last]) & (row[first] == row[last]) & (place[last] - place[first] < width[item[first]])
    edges = np.bincount(first[same], minlength=len(item) + 1) - np.bincount(last[same] + 1, minlength=len(item) + 1)
    return order[np.repeat(np.cumsum(edges)[:-1] > 0, each)]


def _width(length: np.ndarray | int) -> np.ndarray | int:
    """Words in a passage that is aligned with an item of ``length`` words."""
    return length + np.maximum(length // 2, 1) + 2 * (length // 2 + 1)


def _aligned(
    item: np.ndarray, hashes: np.ndarray, first: np.ndarray, end: np.ndarray, begin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of ``item`` with each passage: share of words repeated, its first word's place.

    All passages of an item are aligned together, one word of the item at a time.
    """
    step, slack = max(len(item) // 2, 1), len(item) // 2 + 1
    at = begin[:, None] * step - slack + np.arange(_width(len(item)))
    real = (at >= 0) & (first[:, None] + at < end[:, None])
    passage = hashes[np.where(real, first[:, None] + at, 0)]
    column = np.arange(passage.shape[1])
    gaps = column * -CHANGED * SCORE
    above = np.zeros(passage.shape, np.int64)
    best = np.zeros(len(passage), np.int64)
    for word in item:
        diagonal = np.zeros_like(above)
        diagonal[:, 1:] = above[:, :-1]
        equal = (passage == word) & real
        diagonal = np.where(diagonal == 0, column, diagonal)
        here = np.maximum(diagonal + np.where(equal, EQUAL * SCORE + REPEATED, CHANGED * SCORE), above + CHANGED * SCORE)
        here = np.maximum(here, 0)
        # Extra words of the passage: the best cell to the left, less its distance.
        here = np.maximum.accumulate(here + gaps, axis=1) - gaps
        above = np.where(here < SCORE, 0, here)
        best = np.maximum(best, above.max(axis=1))
    return best % SCORE // REPEATED / len(item), at[np.arange(len(at)), best % REPEATED]
