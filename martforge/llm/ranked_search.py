"""Ranked search: the documents that best match each item of a query set, by the terms they share.

Common terms stand in nearly every document, so a document's score for every item can't be kept.
Method (pipelined term partitioning):

1. One scan lists, for blocks of documents, where the items' terms stand and how often.
2. Every term has one owner, rare terms the first and common ones the last. A bundle of all items
   visits the owners in turn, once per block. It carries sparse sums, document by document, and each
   owner adds the scores of its own terms.
3. After each owner, documents go that can't get among the best any more, even if they held every
   term still to come. This loses nothing, and few documents are left when the common terms follow.
4. What each block has left is merged into the final ranking.

Scores are whole numbers, so sums don't depend on their order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import slices, word_hashes, words_of

# Bytes of text in one block, and the most documents, which are numbered by 16 bits.
BLOCK_BYTES = 8 << 20
BLOCK_DOCS = 1 << 16
POSTINGS = "doc_ids binary, lengths binary, terms binary, counts binary, docs binary, times binary"
BUNDLE = "block long, doc_ids binary, norms binary, items binary, counts binary, docs binary, scores binary"
# Bytes that end a term: all of ASCII but digits and letters. The others in lower case.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_COUNTED = -1, -2  # in place of a term: the number of documents, and of all their terms


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, owners: int = 3, block_bytes: int = 4 << 20, bundle: int = 256
) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of ASCII letters and
    digits and of any other characters beyond ASCII; A-Z count as a-z. Scores above zero are ranked,
    equal ones by doc_id. Null and empty texts hold no terms. Items that share an id are one item, with
    the terms of all of them. Documents that share an id are ranked each; those without one are left out.

    The items' terms go to the executors, ``block_bytes`` of text at a time, each with a scan of its
    own. At most ``bundle`` items travel together.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries = Queries.of([(r.item_id, r.text) for r in rows])
        postings = docs.mapInArrow(_postings(queries.terms), POSTINGS)
        postings = stored(postings.withColumn("block", F.monotonically_increasing_id()), "postings")
        queries = queries.weighed(postings, owners)
        found += [_visit_owners(postings, some, owners, k) for some in queries.bundles(bundle)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class Queries:
    """Items as sets of terms. ``terms`` are sorted hashes; the other arrays tell of each term."""

    ids: list[int | None]
    items: list[np.ndarray]  # indexes of their terms
    terms: np.ndarray
    weight: np.ndarray | None = None
    most: np.ndarray | None = None  # no document gets more for the term
    owner: np.ndarray | None = None
    documents: int = 0
    length: int = 0  # terms of all documents

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Queries:
        hashes, row = _terms(pa.array([text for _, text in rows], pa.string()))
        terms, index = np.unique(hashes, return_inverse=True)
        by_id: dict[int | None, list[np.ndarray]] = {}
        ends = np.searchsorted(row, np.arange(len(rows) + 1))
        for n, (item_id, _) in enumerate(rows):
            by_id.setdefault(item_id, []).append(index[ends[n]: ends[n + 1]])
        return cls(list(by_id), [np.unique(np.concatenate(found)) for found in by_id.values()], terms)

    def weighed(self, postings: DataFrame, owners: int) -> Queries:
        """With weights and owners by how many documents hold each term; one row per term comes back."""
        counts = postings.mapInArrow(_count(len(self.terms)), "term long, n long, times long")
        counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.max("times").alias("times")).collect()
        held, times = np.zeros(len(self.terms), np.int64), np.zeros(len(self.terms), np.int64)
        totals = dict.fromkeys(NOT_COUNTED, 0)
        for row in counts:
            if row.term < 0:
                totals[row.term] = row.n
            else:
                held[row.term], times[row.term] = row.n, row.times
        documents, length = (totals[t] for t in NOT_COUNTED)
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
        weight = np.array(weight, np.int64)
        # Every owner gets about as many places to look through.
        order = np.argsort(held, kind="stable")
        before = np.cumsum(held[order]) - held[order]
        owner = np.empty(len(held), np.int64)
        owner[order] = before * owners // max(1, held.sum())
        shortest = _norms(np.ones(1, np.int64), documents, max(1, length))
        return replace(
            self, weight=weight, most=weight * _share(times, shortest), owner=owner, documents=documents, length=length
        )

    def bundles(self, size: int) -> Iterator[Queries]:
        for at in range(0, max(1, len(self.ids)), size):
            yield replace(self, ids=self.ids[at: at + size], items=self.items[at: at + size])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and the row each stands in."""
    words = words_of(texts, NO_TERM)
    return word_hashes(replace(words, data=LOWER[words.data])), words.row


def _norms(lengths: np.ndarray, documents: int, length: int) -> np.ndarray:
    """100 for a document of average length, half of that for an empty one."""
    return 50 + 50 * lengths * documents // length


def _share(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What share of a term's weight, in millionths, a document gets that holds it so many times."""
    return 1_000_000_000 * times // (1000 * times + 20 * norms)


def _postings(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per block of documents: which of the terms it holds, in how many documents, in which and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = (b.slice(at, BLOCK_DOCS) for b in batches for at in range(0, len(b), BLOCK_DOCS))
        for some in (p for b in cut for p in slices(b, "text", BLOCK_BYTES)):
            hashes, row = _terms(some.column("text"))
            lengths = np.bincount(row, minlength=len(some))
            at = np.searchsorted(terms, hashes)
            known = np.flatnonzero(np.append(terms, 0)[at] == hashes) if len(terms) else at[:0]
            places, times = np.unique(at[known] * BLOCK_DOCS + row[known], return_counts=True)
            held, counts = np.unique(places // BLOCK_DOCS, return_counts=True)
            yield _row(
                POSTINGS, some.column("doc_id").to_numpy(), lengths, held.astype("<u4"), counts.astype("<u4"),
                (places % BLOCK_DOCS).astype("<u2"), times.astype("<u4"),
            )

    return run


def _row(schema: str, *values: int | np.ndarray) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    cells = [pa.array([v.tobytes()], pa.binary()) if isinstance(v, np.ndarray) else pa.array([v]) for v in values]
    return pa.RecordBatch.from_arrays(cells, names)


def _count(terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many documents each term stands, and how often at most in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, most = np.zeros(terms, np.int64), np.zeros(terms, np.int64)
        documents = length = 0
        for row in (r for b in batches for r in b.to_pylist()):
            lengths = np.frombuffer(row["lengths"], "<i8")
            documents, length = documents + np.count_nonzero(lengths), length + lengths.sum()
            found, counts = np.frombuffer(row["terms"], "<u4"), np.frombuffer(row["counts"], "<u4").astype(np.int64)
            held[found] += counts
            if len(found):
                times = np.maximum.reduceat(np.frombuffer(row["times"], "<u4"), np.cumsum(counts) - counts)
                most[found] = np.maximum(most[found], times)
        some = np.flatnonzero(held)
        columns = [
            np.append(some, NOT_COUNTED), np.append(held[some], [documents, length]), np.append(most[some], [0, 0]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["term", "n", "times"])

    return run


def _visit_owners(postings: DataFrame, queries: Queries, owners: int, k: int) -> DataFrame:
    """Send the bundle through all owners; item_id, doc_id and score of the best documents of each block."""
    bundle = postings.select("block", "doc_ids", "lengths").mapInArrow(_start(queries), BUNDLE)
    owned = "block long, terms binary, counts binary, docs binary, times binary"
    for owner in range(owners):
        places = postings.select("block", "terms", "counts", "docs", "times").mapInArrow(_owned(queries, owner), owned)
        bundle = bundle.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(_add(queries, owner, k), BUNDLE)
    return bundle.mapInArrow(_best(queries, k), "item_id long, doc_id long, score long")


def _start(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An empty bundle per block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, "<i8")
        for row in (r for b in batches for r in b.to_pylist()):
            norms = _norms(np.frombuffer(row["lengths"], "<i8"), queries.documents, max(1, queries.length))
            doc_ids = np.frombuffer(row["doc_ids"], "<i8")
            yield _row(BUNDLE, row["block"], doc_ids, norms, nothing, nothing, nothing, nothing)

    return run


def _owned(queries: Queries, owner: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The places of one owner's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            terms, counts = np.frombuffer(row["terms"], "<u4"), np.frombuffer(row["counts"], "<u4")
            own = queries.owner[terms] == owner
            places = np.repeat(own, counts)
            yield _row(
                "block, terms, counts, docs, times", row["block"], terms[own], counts[own],
                np.frombuffer(row["docs"], "<u2")[places], np.frombuffer(row["times"], "<u4")[places],
            )

    return run


def _sums(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A bundle's items, each with documents and their scores so far."""
    counts = np.frombuffer(row["counts"], "<i8")
    docs, scores = np.frombuffer(row["docs"], "<u2"), np.frombuffer(row["scores"], "<i8")
    ends = np.cumsum(counts)
    for item, start, end in zip(np.frombuffer(row["items"], "<i8").tolist(), ends - counts, ends):
        yield item, docs[start:end], scores[start:end]


def _add(queries: Queries, owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's turn: add the scores of its terms, drop documents without a chance."""

    def run(bundle: pa.Table, places: pa.Table) -> pa.Table:
        row, place = bundle.to_pylist()[0], places.to_pylist()[0]
        norms = np.frombuffer(row["norms"], "<i8")
        docs, times = np.frombuffer(place["docs"], "<u2"), np.frombuffer(place["times"], "<u4").astype(np.int64)
        share = _share(times, norms[docs])
        terms, counts = np.frombuffer(place["terms"], "<u4"), np.frombuffer(place["counts"], "<u4").astype(np.int64)
        ends = np.cumsum(counts)
        where = {term: slice(end - n, end) for term, n, end in zip(terms.tolist(), counts.tolist(), ends.tolist())}
        before = {item: (docs_, scores) for item, docs_, scores in _sums(row)}
        items, sums = [], []
        for item, own in enumerate(queries.items):
            score = np.zeros(len(norms), np.int64)
            if item in before:
                score[before[item][0]] = before[item][1]
            for term in own[queries.owner[own] == owner].tolist():
                if term in where:  # a document stands once under a term
                    score[docs[where[term]]] += queries.weight[term] * share[where[term]]
            to_come = queries.most[own[queries.owner[own] > owner]].sum()
            some = np.flatnonzero(score)
            if len(some) > k:
                least = np.partition(score[some], -k)[-k]
                some = some[score[some] + to_come >= least]
            if len(some):
                items.append(item)
                sums.append((some.astype("<u2"), score[some]))
        kept, scores = (np.concatenate(c) for c in zip(*sums)) if sums else (np.empty(0, "<u2"), np.empty(0, "<i8"))
        done = _row(
            BUNDLE, row["block"], np.frombuffer(row["doc_ids"], "<i8"), norms, np.array(items, "<i8"),
            np.array([len(s[0]) for s in sums], "<i8"), kept, scores,
        )
        return pa.Table.from_batches([done])

    return run


def _best(queries: Queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each block, by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            doc_ids = np.frombuffer(row["doc_ids"], "<i8")
            for item, docs, scores in _sums(row):
                order = np.lexsort((doc_ids[docs], -scores))[:k]
                columns = [
                    pa.array([queries.ids[item]] * len(order), pa.int64()), pa.array(doc_ids[docs[order]]), pa.array(scores[order]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run
