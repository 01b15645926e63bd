"""Product codes for vectors: each of a vector's parts is named by the nearest entry of a codebook.

Codebooks are fitted over all vectors by ball k-means.  The parts that an entry was nearest to
in the last round form its ball.  Seen from the entry's new place, only entries closer than
the ball's diameter can take parts over; a part in the ball's core, within half the distance to
the closest of them, stays without being compared; and the rings around the core say how
many of the next entries each other part has to be compared with.  All distances are exact integers.

Vectors stay where they are read.  What meets are sums per entry, and a codebook has a
fixed size, so rounds cost the same on any number of machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.inner_products import quantised
from logsift.session import materialize

#: Scaled components are held within this size, so that squares and their sums stay exact.
LARGEST = 1 << 20
#: Groups whose errors are sent to every task; with more, groups are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def nearest(parts: np.ndarray, book: np.ndarray, last: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance to it; ties go to the lower entry.

    ``last`` holds the parts' entries of the round before.  Without it all entries are compared.
    """
    if last is None:
        far = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in book], axis=1)
        code = far.argmin(axis=1)
        return code, far[np.arange(len(parts)), code]
    code, best = last.copy(), ((parts - book[last]) ** 2).sum(axis=1)
    gaps = ((book[:, None] - book) ** 2).sum(axis=2)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, last, best)
    # An entry is out of a ball's reach if it is over two radii away: squared, over four times.
    out = gaps.max() + 1
    gaps = np.where(gaps <= 4 * radius[:, None], gaps, out)
    np.fill_diagonal(gaps, out)
    order = np.argsort(gaps, axis=1, kind="stable")
    rings = np.take_along_axis(gaps, order, axis=1) + np.arange(len(book))[:, None] * (out + 1)
    reach = np.searchsorted(rings.ravel(), last * (out + 1) + np.minimum(4 * best, out - 1), side="right")
    reach -= last * len(book)
    for turn in range(reach.max(initial=0)):
        open_parts = np.flatnonzero(reach > turn)
        rival = order[last[open_parts], turn]
        far = ((parts[open_parts] - book[rival]) ** 2).sum(axis=1)
        won = (far < best[open_parts]) | ((far == best[open_parts]) & (rival < code[open_parts]))
        code[open_parts[won]], best[open_parts[won]] = rival[won], far[won]
    return code, best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are continued with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _assigner(books: np.ndarray, keep: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Codes the vectors of a task; ``keep`` returns the vectors again for another round."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, _, size = books.shape
        for batch in batches:
            vectors = _matrix(batch["vector"], count * size)
            known = "code" in batch.schema.names and batch.num_rows
            last = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, count) if known else None
            codes, error = np.zeros((len(vectors), count), np.uint8), np.zeros(len(vectors), np.int64)
            for i, book in enumerate(books):
                before = last[:, i].astype(np.int64) if known else None
                codes[:, i], far = nearest(vectors[:, i * size : (i + 1) * size], book, before)
                error += far
            coded = pa.array([row.tobytes() for row in codes], pa.binary())
            rest = {"vector": batch["vector"]} if keep else {"error": pa.array(error)}
            columns = {"id": batch["id"], "label": batch["label"], "code": coded} | rest
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return assign


def _sums(shape: tuple[int, int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up a task's parts by their entries: (place, total), the last places being the counts."""
    count, entries, size = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros(shape, np.int64), np.zeros((count, entries), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], count * size).reshape(-1, count, size)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, count)
            for i in range(count):
                np.add.at(total[i], codes[:, i], vectors[:, i])
                members[i] += np.bincount(codes[:, i], minlength=entries)
        flat = np.concatenate([total.ravel(), members.ravel()])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["place", "total"])

    return add


def _moved(books: np.ndarray, coded: DataFrame) -> np.ndarray:
    """Entries at the mean of their parts, rounded down; unused ones stay."""
    rows = coded.select("vector", "code").mapInArrow(_sums(books.shape), "place long, total long")
    flat = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for row in rows.groupBy("place").agg(F.sum("total").alias("total")).collect():  # as many rows as codebook numbers
        flat[row["place"]] = row["total"]
    total, members = flat[: books.size].reshape(books.shape), flat[books.size :].reshape(*books.shape[:2], 1)
    return np.where(members > 0, total // np.maximum(members, 1), books)


def compress(
    vectors: DataFrame, vec_id: str, vector: str, label: str, factor: int, parts: int, entries: int, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array of part, entry and component.

    Components are floor(``factor`` * x), held within 2 ** 20 either way.  Codebooks start as
    the parts of the ``entries`` (256 at most) vectors with the smallest ids, fewer if there are
    fewer vectors, and move to the means of their parts ``rounds`` times.

    Returns (id, label, code, error): a byte per part, and the squared distance that is left.
    Null vectors and those with a null or non-finite component are dropped.  Shorter vectors
    count as continued with zeros.  Rows that repeat an id are all coded, and those without one
    start a codebook last.  No rows give no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    whole = F.transform(quantised(F.col(vector), factor), lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("vector"))
    rows = rows.where("vector is not null")
    size = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = _matrix(first, parts * size).reshape(-1, parts, size).swapaxes(0, 1)

    head = f"id long, label {rows.schema['label'].dataType.simpleString()}, code binary"
    for _ in range(rounds):
        rows = materialize(spark, rows.mapInArrow(_assigner(books, True), f"{head}, vector array<int>"))
        books = _moved(books, rows)
    return rows.mapInArrow(_assigner(books, False), f"{head}, error long"), books


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Adds ``label_error``, the error summed over all rows of the same group, nulls being one."""
    coded = materialize(coded.sparkSession, coded)
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("label_error"))
    sums = materialize(coded.sparkSession, sums)
    few = sums.count() <= BROADCAST_GROUPS
    return coded.join(F.broadcast(sums) if few else sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
