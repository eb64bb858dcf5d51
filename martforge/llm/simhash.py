"""Near-duplicate documents by SimHash fingerprint, through a Gray-order hierarchical index.

A fingerprint has 64 bits: a bit is set if it is set in more than half of the hashes of the
text's word shingles. Two fingerprints are linked if they differ in at most ``distance`` bits, and a
group is everything reachable over links.

Method:

1. Equal fingerprints are folded into one, carried by the smallest doc_id, so copies cost
   nothing further on.
2. Cut into ``distance`` + 1 bit fields, two linked fingerprints agree in one field at least. Each
   fingerprint travels once per field, to the partition of that field's value.
3. A partition sorts its fingerprints by Gray rank, which puts similar ones side by side, and
   builds a tree over them. A node keeps only the bits that all its members share and that its
   parent does not keep already. A search adds up the differences on its way down and drops a
   whole node once they exceed the distance, or if its members are in the same group already.
4. Within a partition, links are folded into one per fingerprint before they leave, so a dense
   group never sends all its pairs. Connected components then join the partitions' groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.storage import shuffle_partitions, stored
from martforge.llm.words import slices

BITS = 64
FAN_OUT = 8
QUERIES_AT_ONCE = 4096
NODES_AT_ONCE = 1 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id (smallest doc_id of its group) per row of ``docs``.

    Texts are compared with A-Z in lower case. A text shorter than a shingle is one shingle; a null
    or blank text has fingerprint 0, which links like any other. Rows are linked by fingerprint
    alone, so one doc_id may stand in several rows. A row without a doc_id belongs to its group
    but can't name it; component_id is null if no row of the group has one.
    """
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprints(shingle), "doc_id long, fingerprint long"
    )
    prints = stored(prints, "fingerprints")
    folded = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(_links(folded.select("fingerprint"), distance))
    member = folded.join(groups, folded["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    # Stored, so that the join below is free to split a component that holds much of the corpus.
    named = stored(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    component = member.join(named, "component").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group, and those without a doc_id.

    doc_id should be unique: a document that is a copy in one row is dropped from all its rows.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fingerprint(text: str | None) -> bytes:
        words = (text or "").encode().translate(LOWER).split()
        if not words:
            return bytes(8)
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        size = min(shingle, len(words))
        spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        each, counts = np.frombuffer(digests, np.uint8).reshape(-1, 8), np.zeros(BITS, np.int64)
        for at in range(0, len(each), 1 << 14):
            counts += np.unpackbits(each[at: at + (1 << 14)], axis=1).sum(axis=0, dtype=np.int64)
        return np.packbits(2 * counts > len(each)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text")):
            packed = b"".join(fingerprint(t.as_py()) for t in piece.column("text"))
            prints = np.frombuffer(packed, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return run


def _fields(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``distance`` + 1 fields that cover the fingerprint."""
    edges = np.linspace(0, BITS, distance + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect the same ones as all links together would."""
    fields = F.array(
        *[
            F.struct(
                F.lit(i).alias("field"),
                F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1).alias("value"),
            )
            for i, (low, width) in enumerate(_fields(distance))
        ]
    )
    return (
        prints.select("fingerprint", F.inline(fields))
        .repartition(shuffle_partitions(prints), "field", "value")
        .select("fingerprint", "field")
        .mapInArrow(_search_partition(distance), "a long, b long")
    )


def _search_partition(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not columns:
            return
        prints, field = (np.concatenate(c) for c in zip(*columns))
        for i, (low, width) in enumerate(_fields(distance)):
            own = prints[field == i]
            if len(own):
                a, b = linked(own.view(np.uint64), low, width, distance)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], ["a", "b"])

    return run


@dataclass(frozen=True)
class _Level:
    """Nodes of one depth: the bits their members share, those not kept above, and their values."""

    shared: np.ndarray
    own: np.ndarray
    pattern: np.ndarray


def linked(prints: np.ndarray, low: int, width: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints joined to a representative each, among those that agree in one bit field.

    Returns index pairs (member, representative): two fingerprints share a representative
    exactly if a chain of links joins them.
    """
    # The field moves to the top, so that fingerprints which agree in it are neighbours.
    turn = np.uint64(BITS - low - width)
    turned = (prints << turn) | (prints >> (np.uint64(BITS) - turn)) if turn else prints
    order = np.argsort(_gray_rank(turned), kind="stable")
    turned = turned[order]
    levels = _tree(turned)
    top = np.uint64(BITS - width)
    group = np.flatnonzero(np.diff(turned >> top, prepend=~(turned[0] >> top)))
    sizes = np.diff(group, append=len(turned))
    begins, ends = np.repeat(group, sizes), np.repeat(group + sizes, sizes)
    labels = np.arange(len(turned))
    busy = np.flatnonzero(ends - begins > 1)
    todo = [busy[at: at + QUERIES_AT_ONCE] for at in range(0, len(busy), QUERIES_AT_ONCE)][::-1]
    while todo:
        some = todo.pop()
        found = _search(turned, levels, _common_labels(labels), some, ends[some], distance)
        if found is None:  # too many nodes in reach at once
            todo += [some[len(some) // 2:], some[: len(some) // 2]]
        else:
            _join(labels, *found)
    member = np.flatnonzero(labels != np.arange(len(labels)))
    return order[member], order[labels[member]]


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _tree(values: np.ndarray) -> list[_Level]:
    """Levels from the fingerprints up; each node covers ``FAN_OUT`` nodes below it."""
    ones, shared = [values], [np.full(len(values), ~np.uint64(0))]
    while len(ones[-1]) > 1:
        cuts = np.arange(0, len(ones[-1]), FAN_OUT)
        all_one = np.bitwise_and.reduceat(ones[-1], cuts)
        all_zero = np.bitwise_and.reduceat(~ones[-1] & shared[-1], cuts)
        ones.append(all_one)
        shared.append(all_one | all_zero)
    levels = []
    for depth, (pattern, common) in enumerate(zip(ones, shared)):
        above = shared[depth + 1][np.arange(len(common)) // FAN_OUT] if depth + 1 < len(shared) else np.uint64(0)
        levels.append(_Level(common, common & ~above, pattern))
    return levels


def _common_labels(labels: np.ndarray) -> list[np.ndarray]:
    """Per level of the tree: the label that all members of a node have, or -1."""
    out = [labels]
    while len(out[-1]) > 1:
        cuts = np.arange(0, len(out[-1]), FAN_OUT)
        low, high = np.minimum.reduceat(out[-1], cuts), np.maximum.reduceat(out[-1], cuts)
        out.append(np.where(low == high, low, -1))
    return out


def _search(
    values: np.ndarray,
    levels: list[_Level],
    common: list[np.ndarray],
    queries: np.ndarray,
    ends: np.ndarray,
    distance: int,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Links from each query to fingerprints after it in its field group; None if they are too many.

    Nodes whose members all belong to the query's group already are passed over.
    """
    start = np.ceil(np.log(np.maximum(ends - queries, FAN_OUT)) / np.log(FAN_OUT)).astype(int) - 1
    start = np.minimum(start, len(levels) - 1)
    who, node, diff = (np.empty(0, np.int64) for _ in range(3))
    for depth in range(int(start.max()), -1, -1):
        level, size = levels[depth], FAN_OUT**depth
        # Children of the nodes that are still in reach add the bits they share beyond their parent.
        who, diff = np.repeat(who, FAN_OUT), np.repeat(diff, FAN_OUT)
        node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        inside = node < len(level.own)
        who, node, diff = who[inside], node[inside], diff[inside]
        diff = diff + np.bitwise_count((values[queries[who]] ^ level.pattern[node]) & level.own[node])
        # Searches that start at this depth do so at each node of their group.
        new = np.flatnonzero(start == depth)
        first, last = (queries[new] + 1) // size, (ends[new] - 1) // size
        count = np.maximum(last - first + 1, 0)
        new_who = np.repeat(new, count)
        new_node = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        new_diff = np.bitwise_count((values[queries[new_who]] ^ level.pattern[new_node]) & level.shared[new_node])
        who, node, diff = (
            np.concatenate([x, y.astype(np.int64)]) for x, y in ((who, new_who), (node, new_node), (diff, new_diff))
        )
        keep = (diff <= distance) & ((node + 1) * size > queries[who] + 1) & (node * size < ends[who])
        keep &= common[depth][node] != common[0][queries[who]]
        who, node, diff = who[keep], node[keep], diff[keep]
        if len(who) > NODES_AT_ONCE and len(queries) > 1:
            return None
    return queries[who], node


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair; a label is always the smallest index of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter
