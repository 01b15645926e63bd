"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full-length pieces, the first
piece taking the remainder.  How the pieces combine depends only on how many
there are of each length, so the packing plan is made from at most
``capacity`` counts, however large the corpus:

1. Martello and Toth's reduction fixes every small set of lengths that
   dominates all other sets with the same longest piece; each such set is
   used as often as its lengths allow.
2. What is left is packed best-fit, longest pieces first.

Each piece then finds its sequence from its rank among the pieces of its length and
takes its token ids there, so a sequence is its pieces' ids in the order of their offsets.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from logsift.llm.prefix_sums import total_before
from logsift.session import materialize

#: How byte-level BPE files split text before merging, without needless backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Short texts that a task remembers with their ids, and how many characters count as short.
REMEMBERED_TEXTS, SHORT = 10_000, 1000
#: Token ids that a batch of pieces holds before it is passed on.
BATCH_IDS = 4_000_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenIds:
    """Encodes texts with a byte-level BPE file to little-endian 32-bit ids.

    Short texts are often copies, such as notices and error pages, and are encoded once.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.known.get(text) if len(text) <= SHORT else None
        if ids is None:
            ids = self.bpe.encode_to_numpy(text, allowed_special="all").tobytes()
            if len(text) <= SHORT:
                if len(self.known) >= REMEMBERED_TEXTS:
                    self.known.clear()
                self.known[text] = ids
        return ids


@functools.lru_cache(maxsize=2)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def _piece_batch(rows: list[tuple[int | None, int, int, int]], ids: list[bytes]) -> pa.RecordBatch:
    """Rows (doc_id, piece, start, length) with their ids, which ``ids`` holds in the same order.

    Ids travel in two bytes each if all of the batch's are small enough, else in four.
    """
    columns = list(zip(*rows)) if rows else [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    flat = np.frombuffer(b"".join(ids), np.uint32)
    flat = flat.astype(np.uint16) if flat.max(initial=0) < 1 << 16 else flat
    bounds = np.cumsum([0, *columns[3]], dtype=np.int32) * flat.itemsize
    values = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns, kinds)), values], names=["doc_id", "piece", "start", "length", "ids"]
    )


@F.arrow_udf(ArrayType(IntegerType()))
def _unpacked(ids: pa.Array, length: pa.Array) -> pa.Array:
    """Token ids of pieces as arrays."""
    sizes = length.to_numpy()
    parts = [np.frombuffer(part.as_buffer(), np.uint16 if len(part.as_buffer()) == 2 * n else np.uint32) for part, n in zip(ids, sizes)]
    flat = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat))


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """One row per piece of each document: its place in the document, length and token ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _token_ids(tokenizer), array("I", [end_id]).tobytes()
        encode = encoder.encode
        for batch in batches:
            rows, parts, held = [], [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((key, piece, start, stop - start))
                    start = stop
                parts.append(ids)
                held += total
                if held >= BATCH_IDS:
                    yield _piece_batch(rows, parts)
                    rows, parts, held = [], [], 0
            yield _piece_batch(rows, parts)
        encoder.known.clear()  # workers live on and serve other jobs

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, PIECES)


class _Plan:
    """Runs of equal placements: ``times`` pieces of a length, from rank ``first``
    on, go to as many consecutive sequences from ``sequence`` on, at ``offset``."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.used = np.zeros_like(self.left)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), times, sequence, offset))
        self.used[length] += times
        self.left[length] -= times

    def fix(self, lengths: tuple[int, ...]) -> None:
        """Fills sequences with this set of lengths as long as all are at hand."""
        times = int(min(self.left[w] // lengths.count(w) for w in lengths))
        offset = 0
        for w in lengths:
            self.place(w, times, self.sequences, offset)
            offset += w
        self.sequences += times


def dominating_set(longest: int, left: np.ndarray, capacity: int) -> tuple[int, ...] | None:
    """The set of at most three lengths that can stand for every other set with
    this longest piece, or None if there is no such proof.

    A set stands for another if each of its pieces can be exchanged for pieces of
    the other that are no longer in sum; an optimal packing then exists that uses it.
    """
    room = capacity - longest
    rest = left.copy()
    rest[longest] -= 1
    there = np.flatnonzero(rest[: room + 1])
    if not len(there):
        return (longest,)
    mate = int(there[-1])
    shortest = np.repeat(there[:3], np.minimum(rest[there[:3]], 3))[:3]
    if mate == room or len(shortest) < 2 or shortest[:2].sum() > room:
        return longest, mate
    if len(shortest) == 3 and shortest.sum() <= room:
        return None
    # At most two more pieces fit: compare the best single piece with the best pair.
    partner = np.searchsorted(there, room - there, side="right") - 1
    ok = (partner >= 0) & ~((there[partner] == there) & (rest[there] < 2))
    pairs = [(int(a + b), int(max(a, b)), int(min(a, b))) for a, b in zip(there[ok], there[partner[ok]])]
    if not pairs:
        return None
    total, first, second = max(pairs)
    if mate >= total:
        return longest, mate
    between = there[(there > second) & (there < first)]
    lowest = np.repeat(between[:2], np.minimum(rest[between[:2]], 2))[:2]
    if mate == first and (len(lowest) < 2 or lowest.sum() > room):
        return longest, first, second
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> _Plan:
    """Packs ``counts[w]`` pieces of each length ``w`` up to ``capacity``."""
    plan = _Plan(counts)
    reduced = True
    while reduced:
        reduced = False
        for longest in range(capacity, 0, -1):
            while plan.left[longest] and (found := dominating_set(longest, plan.left, capacity)):
                plan.fix(found)
                reduced = True
    # Best fit: sequences with the same room left are kept together as (first, how many).
    open_at: dict[int, list[tuple[int, int]]] = {}
    for length in range(capacity, 0, -1):
        while n := int(plan.left[length]):
            room = min((r for r, runs in open_at.items() if r >= length and runs), default=capacity)
            each = room // length
            if open_at.get(room):
                first, many = open_at[room].pop()
            else:
                first, many = plan.sequences, -(-n // each)
                plan.sequences += many
            full = min(many, n // each)
            for filled, take, start in ((each, full, first), (n % each, min(1, many - full), first + full)):
                if filled and take:
                    for i in range(filled):
                        plan.place(length, take, start, capacity - room + i * length)
                    open_at.setdefault(room - filled * length, []).append((start, take))
                    many -= take
                    first = start + take
            if many:
                open_at.setdefault(room, []).append((first, many))
    return plan


def pack_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Assigns every piece of every document a sequence and an offset in it.

    Returns doc_id, piece, start, length, ids, sequence_id, offset, where ``ids`` are
    the piece's token ids, the end token's included.  A null or empty text is a document of
    the end token alone.  Repeated rows are packed as often as they occur; other columns are
    ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(spark, tokenize_pieces(docs, tokenizer, capacity, end_id, doc_id, text))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length: at most `capacity`
        counts[row["length"]] = row["count"]
    # How many runs there are depends on the lengths alone, not on the number of pieces.
    runs = np.array(plan_sequences(counts, capacity).runs, np.int64).reshape(-1, 5)
    names = ["_length", "_first", "_times", "_sequence", "offset"]
    placed = F.broadcast(spark.createDataFrame(pa.table([pa.array(column) for column in runs.T], names)))
    ranked = total_before(pieces, "length", F.xxhash64("doc_id", "piece"), F.lit(1), "_rank")
    turn = F.col("_rank") - F.col("_first")
    # A join, not a Python function: the ids' function then is the stage's only one, and a task keeps one Python worker.
    at = ranked.join(placed, (F.col("length") == F.col("_length")) & (turn >= 0) & (turn < F.col("_times")))
    return at.select(
        "doc_id", "piece", "start", "length", _unpacked("ids", "length").alias("ids"), (F.col("_sequence") + turn).alias("sequence_id"), "offset"
    )
