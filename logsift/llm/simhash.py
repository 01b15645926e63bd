"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a document's word
shingles.  Fingerprints that differ in few bits are found by joining their binary
trie with itself: pairs of nodes go down together, count the bits in which their
paths differ, and are dropped once these exceed the allowed distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import component_roots
from logsift.session import materialize

SEED = 42
#: Node pairs that a task expands at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the word shingles; 0 for a text without words.

    Words are split at ASCII white space, A-Z count as lower case, and a text
    of fewer words is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(min(words, len(tokens)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], names=["doc_id", "code"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(hashed, f"doc_id {kind}, code long")


class Links:
    """Groups of positions that are linked, each known by its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_trie(codes: np.ndarray, same: int, distance: int) -> np.ndarray:
    """Root position of each code under links of at most ``distance`` differing bits.

    ``codes`` are sorted and distinct.  Node pairs start below the top ``same``
    bits, in which linked codes must agree here.
    """
    links = Links(len(codes))
    heads = np.flatnonzero(np.diff(codes >> np.uint64(64 - same), prepend=~codes[:1] >> np.uint64(64 - same)))
    ends = np.append(heads[1:], len(codes))
    many = ends - heads > 1
    # A node is a range of positions; columns: first node from, to, second node from, to, bits that differ.
    start = np.stack([heads, ends, heads, ends, np.zeros_like(heads)])[:, many]
    stack = [(start[:, i : i + FRONTIER], 63 - same) for i in range(0, start.shape[1], FRONTIER)]
    while stack:
        nodes, bit = stack.pop()
        if not nodes.shape[1]:
            continue
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(nodes[:, :half], bit), (nodes[:, half:], bit)]
            continue
        a0, a1, b0, b1, errors = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(codes[a] ^ codes[b]) <= distance
            links.add(a[near], b[near])
            a0, a1, b0, b1, errors = nodes[:, ~single]
        if bit < 0 or not len(a0):
            continue
        one = np.uint64(1 << bit)
        below = ~np.uint64((1 << (bit + 1)) - 1)
        am, bm = (np.clip(np.searchsorted(codes, codes[lo] & below | one), lo, hi) for lo, hi in ((a0, a1), (b0, b1)))
        own = a0 == b0
        pairs = [
            np.stack([a0, am, b0, bm, errors]),
            np.stack([am, a1, bm, b1, errors]),
            np.stack([a0, am, bm, b1, errors + 1]),
            np.stack([am, a1, b0, bm, errors + 1])[:, ~own],
        ]
        nodes = np.concatenate(pairs, axis=1)
        a0, a1, b0, b1, errors = nodes
        alive = (a0 < a1) & (b0 < b1) & (errors <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((nodes[:, alive], bit - 1))
    return links.root


def _orders(distance: int) -> tuple[int, list[list[int]]]:
    """Width of a part, and the orders of parts that put two of them first.

    With ``distance + 2`` parts, codes within the distance agree in two parts at
    least, so each link is found in an order that begins with these.
    """
    parts = distance + 2
    if 64 % parts:
        parts = next(p for p in (4, 8, 16, 32, 64) if p >= parts)
    chosen = list(itertools.combinations(range(parts), 2 if parts == distance + 2 else parts - distance))
    return 64 // parts, [[*first, *(p for p in range(parts) if p not in first)] for first in chosen]


def _arranged(codes: np.ndarray, order: list[int], width: int) -> np.ndarray:
    """Codes with their parts in another order; part 0 is the highest."""
    out, mask = np.zeros_like(codes), np.uint64((1 << width) - 1)
    for part in order:
        out = out << np.uint64(width) | codes >> np.uint64(64 - width * (part + 1)) & mask
    return out


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``distance`` would.

    The trie is walked in several bit orders, each from nodes below which only
    the remaining bits may differ.  These nodes are dealt over the tasks; a task
    reports one link per code, never all pairs.
    """
    width, orders = _orders(distance)
    parts = 64 // width
    agree = parts - distance

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, order in enumerate(orders):
                code = _arranged(own, order, width)
                node = (code >> np.uint64(64 - agree * width)).view(np.int64)
                columns = [pa.array(np.full(len(code), number, np.int32)), pa.array(node), pa.array(code.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["turn", "node", "code"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(2).to_numpy().view(np.uint64)) for b in batches]
        if not held:
            return
        turns, rows = (np.concatenate(x) for x in zip(*held))
        for number, order in enumerate(orders):
            found = np.sort(rows[turns == number])
            if not len(found):
                continue
            root = join_trie(found, agree * width, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            back = [order.index(part) for part in range(parts)]
            ends = [pa.array(_arranged(found[at], back, width).view(np.int64)) for at in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    dealt = codes.mapInArrow(arranged, "turn int, node long, code long").repartition("turn", "node")
    return dealt.mapInArrow(joined, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that links lead to, its own included.
    Null, empty and blank texts have fingerprint zero and are linked like others.
    Repeated rows appear as often as they occur; a component of null doc_ids alone
    has a null component_id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    marked = materialize(spark, fingerprints(docs, words, doc_id, text))
    distinct = materialize(spark, marked.groupBy("code").agg(F.min("doc_id").alias("first")))
    roots = component_roots(near_links(distinct.select("code"), distance))
    placed = distinct.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    smallest = placed.groupBy(F.col("root").alias("top")).agg(F.min("first").alias("component_id"))
    members = placed.join(smallest, F.col("root") == F.col("top")).select(F.col("code").alias("of"), "component_id")
    return marked.join(members, F.col("code") == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
