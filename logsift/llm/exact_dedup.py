"""Exact duplicates by counting quotient filters and a comparison of the texts.

Every task sums up its texts in a counting quotient filter: 64-bit fingerprints cut
into a quotient, kept as two bit vectors, and a remainder, with a counter where a
fingerprint repeats.  Filters merge without loss by their sorted remainders.
Fingerprints counted once belong to unique texts; only the others' texts are compared.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A fingerprint's top bits name its block, the unit in which filters are exchanged.
BLOCK_BITS = 12
REST = 64 - BLOCK_BITS
#: Bits of the map that routes texts to comparison: 2 ** 26, or 8 MB, at any corpus size.
ROUTE_BITS = 26


def pack_filter(prints: np.ndarray, counts: np.ndarray) -> bytes:
    """Quotient filter of one block: distinct sorted fingerprints and how often each occurs."""
    n = len(prints)
    quotient_bits = max(3, int(n).bit_length())
    rest = prints & np.uint64((1 << REST) - 1)
    quotient = (rest >> np.uint64(REST - quotient_bits)).astype(np.int64)
    remainder = rest & np.uint64((1 << (REST - quotient_bits)) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotient] = True
    run_end = np.diff(quotient, append=-1) != 0
    width = -(-(REST - quotient_bits) // 8)
    low = remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    repeated = np.flatnonzero(counts > 1)
    parts = (np.packbits(occupied), np.packbits(run_end), low, repeated.astype("<u4"), counts[repeated].astype("<i8"))
    return struct.pack("<BII", quotient_bits, n, len(repeated)) + b"".join(p.tobytes() for p in parts)


def unpack_filter(block: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that :func:`pack_filter` was given."""
    quotient_bits, n, repeats = struct.unpack_from("<BII", data)
    width = -(-(REST - quotient_bits) // 8)
    sizes = ((1 << quotient_bits) // 8, -(-n // 8), n * width, 4 * repeats, 8 * repeats)
    ends = np.cumsum([struct.calcsize("<BII"), *sizes])
    occupied, run_end, low, repeated, more = (np.frombuffer(data[a:b], np.uint8) for a, b in zip(ends, ends[1:]))
    runs = np.concatenate([[0], np.cumsum(np.unpackbits(run_end, count=n))[:-1]]).astype(np.int64)
    quotient = np.flatnonzero(np.unpackbits(occupied))[runs].astype(np.uint64)
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :width] = low.reshape(n, width)
    counts = np.ones(n, np.int64)
    counts[repeated.view("<u4")] = more.view("<i8")
    prints = np.uint64(block << REST) | quotient << np.uint64(REST - quotient_bits) | wide.view("<u8").ravel()
    return prints, counts


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums the counts of equal fingerprints over several filters."""
    prints, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    counts = np.zeros(len(prints), np.int64)
    np.add.at(counts, at, np.concatenate([c for _, c in parts]))
    return prints, counts


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.unique(b.column(0).to_numpy().view(np.uint64), return_counts=True) for b in batches]
    if not parts:
        return
    prints, counts = merge_counts(parts)
    block = (prints >> np.uint64(REST)).astype(np.int64)
    blocks, starts = np.unique(block, return_index=True)
    ends = np.append(starts[1:], len(block))
    packed = [pack_filter(prints[a:b], counts[a:b]) for a, b in zip(starts, ends)]
    yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], names=["block", "filter"])


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block with repeated fingerprints, its slice of the routing map."""
    parts = [unpack_filter(k.as_py(), f.as_py()) for b in batches for k, f in zip(b.column(0), b.column(1))]
    if not parts:
        return
    prints, counts = merge_counts(parts)
    slots = (prints[counts > 1] >> np.uint64(64 - ROUTE_BITS)).astype(np.int64)
    each = 1 << (ROUTE_BITS - BLOCK_BITS)
    blocks, slices = np.unique(slots // each), []
    for block in blocks:
        bits = np.zeros(each, bool)
        bits[slots[slots // each == block] % each] = True
        slices.append(np.packbits(bits).tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(slices, pa.binary())], names=["block", "bits"])


def repeated_map(prints: DataFrame) -> np.ndarray:
    """Bit map of fixed size that holds a set bit for every fingerprint occurring twice or more."""
    filters = prints.mapInArrow(_build, "block int, filter binary").repartition("block")
    size = 1 << (ROUTE_BITS - BLOCK_BITS - 3)
    bits = np.zeros(1 << (ROUTE_BITS - 3), np.uint8)
    for row in filters.mapInArrow(_routes, "block int, bits binary").collect():  # at most 2 ** 12 slices, 8 MB in all
        bits[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bits


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds keep_id, group_size, kept and text_sha256 to every row.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts
    the row with the largest ``doc_id`` is kept.  Rows without an id are kept
    only if no equal text has one; rows that repeat an id with the same text are one
    document and kept or dropped together.  Existing columns of these names are
    replaced.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    kept = [c for c in docs.columns if c not in added]
    value = F.coalesce(F.col(text), F.lit(""))
    bits = docs.sparkSession.sparkContext.broadcast(repeated_map(docs.select(F.xxhash64(value).alias("print"))))

    @F.pandas_udf("boolean")
    def may_repeat(prints: pd.Series) -> pd.Series:
        slot = (prints.to_numpy().view(np.uint64) >> np.uint64(64 - ROUTE_BITS)).astype(np.int64)
        return pd.Series(bits.value[slot >> 3] >> (7 - (slot & 7)) & 1 == 1)

    suspects = docs.select(F.col(doc_id).alias("_id"), value.alias("_text")).where(may_repeat(F.xxhash64("_text")))
    groups = (
        suspects.groupBy("_text")  # the texts themselves: each task sends one row per distinct text
        .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
        .where("_size > 1")
        .select(F.sha2(F.encode("_text", "UTF-8"), 256).alias("_of"), "_keep", "_size")
    )
    # The documents' own columns travel in one struct, so their names never meet those used here.
    marked = docs.select(
        F.struct(*kept).alias("_row"), F.col(doc_id).alias("_id"), F.sha2(F.encode(value, "UTF-8"), 256).alias("text_sha256")
    )
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return marked.join(groups, F.col("text_sha256") == F.col("_of"), "left").select(
        "_row.*",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("_id")).alias("kept"),
        "text_sha256",
    )
