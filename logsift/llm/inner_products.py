"""Exact top-k search by inner product over integer vectors.

Vectors are rotated by the singular vectors of the whole set, so that their first
coordinates carry most of their length, and sorted by length, longest first.  A
query's score with a vector is at most the product of their lengths; after the first
coordinates it is at most the partial sum plus the product of what remains of both
(Cauchy-Schwarz).  Whatever cannot reach the query's k-th best score so far is
skipped; the rest is scored exactly in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize

#: Vectors and queries that meet in one task, and the longest vectors that give first bounds.
BLOCK, QUERIES, HEAD = 16_384, 4_096, 2_048
#: Queries and vectors that are scored at once.
STEP_QUERIES, STEP_VECTORS = 256, 4_096


def quantised(vector: Column, factor: int) -> Column:
    """floor(factor * x) of every component as a long array; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are continued with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, vector in zip(out, column):
        row[: len(vector)] = vector
    return out


def _gram(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    total = np.zeros((width, width))
    for batch in batches:
        rows = _matrix(batch["vector"], width).astype(float)
        total += rows.T @ rows
    yield pd.DataFrame({"sums": [total.ravel().tolist()]})


class Search:
    """The k best of some vectors for some queries, seen in blocks of descending length."""

    def __init__(self, rotation: np.ndarray, k: int):
        self.rotation, self.k = rotation, k
        self.lead = max(1, len(rotation) // 2)

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = rows.astype(float) @ self.rotation
        rest = np.sqrt((turned[:, self.lead :] ** 2).sum(axis=1))
        return turned[:, : self.lead], rest, np.sqrt((rows.astype(float) ** 2).sum(axis=1))

    def best(self, query_ids, queries, ids, vectors, bounds) -> pd.DataFrame:
        """Rows (query_id, vec_id, score), ``k`` a query at most, that reach the query's bound.

        Equal scores go to the smaller id; a query does not meet its own id.
        """
        order = np.lexsort((ids, -(vectors.astype(float) ** 2).sum(axis=1)))
        ids, vectors = ids[order], vectors[order]
        lead, rest, length = self._split(vectors)
        found = []
        for q in range(0, len(queries), STEP_QUERIES):
            part = slice(q, q + STEP_QUERIES)
            asked, own, bound = queries[part], query_ids[part], bounds[part].astype(float).copy()
            q_lead, q_rest, q_length = self._split(asked)
            top = np.zeros((0, 3), np.int64)
            for v in range(0, len(vectors), STEP_VECTORS):
                some = slice(v, v + STEP_VECTORS)
                slack = 1e-9 * q_length * length[v] + 1e-6  # rounding in the rotated sums
                if (q_length * length[v] + slack < bound).all():
                    break
                most = q_lead @ lead[some].T + q_rest[:, None] * rest[some]
                at, to = np.nonzero((most + slack[:, None] >= bound[:, None]) & (own[:, None] != ids[some]))
                scores = self._exact(asked, vectors[some], at, to)
                enough = scores >= bound[at]
                at, to, scores = at[enough], to[enough], scores[enough]
                top = np.concatenate([top, np.stack([at, ids[some][to], scores], axis=1)])
                top = top[np.lexsort((top[:, 1], -top[:, 2], top[:, 0]))]
                first = np.searchsorted(top[:, 0], top[:, 0])
                place = np.arange(len(top)) - first
                last = top[place == self.k - 1]
                bound[last[:, 0]] = np.maximum(bound[last[:, 0]], last[:, 2])
                top = top[place < self.k]
            found.append(np.column_stack([own[top[:, 0]], top[:, 1:]]))
        rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    @staticmethod
    def _exact(queries, vectors, at, to) -> np.ndarray:
        """Integer products of the pairs; where most are asked for, all at once in exact doubles."""
        small = abs(queries).max() * float(abs(vectors).max()) * queries.shape[1] < 2**53
        if small and len(at) * 32 > len(queries) * len(vectors):
            return (queries.astype(float) @ vectors.T.astype(float))[at, to].astype(np.int64)
        cuts = range(0, len(at), 65_536)
        parts = [np.einsum("ij,ij->i", queries[at[i : i + 65_536]], vectors[to[i : i + 65_536]]) for i in cuts]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def even_cuts(rows: DataFrame, column: str, parts: int) -> np.ndarray:
    """Values that cut a column into parts of about as many rows, from a bounded summary of all."""
    wanted = [i / parts for i in range(1, parts)]
    return np.array(rows.approxQuantile(column, wanted, 0.1 / parts) if wanted else [], float)


def passed(cuts: np.ndarray, side: str) -> Callable[..., Column]:
    """How many cuts lie below a value (left), or at or below it (right)."""

    @F.pandas_udf("int")
    def count(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(), side=side)).astype("int32")

    return count


def dealt(cuts: np.ndarray) -> Callable[..., Column]:
    """The part that a value belongs to; rows with a value that several cuts share are spread over these parts."""

    @F.pandas_udf("int")
    def part(values: pd.Series, spread: pd.Series) -> pd.Series:
        low, high = (np.searchsorted(cuts, values.to_numpy(), side=s) for s in ("left", "right"))
        return pd.Series(low + spread.to_numpy() % (high - low + 1)).astype("int32")

    return part


def top_inner_products(vectors: DataFrame, vec_id: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query row's ``k`` best other rows.

    ``vector`` is an array of longs.  Equal scores go to the smaller id.  Rows with a
    null id or vector take no part; a vector shorter than others counts as continued
    with zeros.  Of rows that repeat an id all are candidates of other queries, and
    the query is asked once.

    The longest vectors, a fixed number, are tried first and give every query a bound,
    and with it the least length that a better vector must have.  Queries are dealt in groups
    of similar least length and vectors in blocks of similar length; each pair of a group
    and a block that can hold a better vector is one task's work and returns ``k`` rows a
    query at most.  The other pairs are never sent.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = materialize(spark, rows.where("id is not null and vector is not null").withColumn(
        "length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    ))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.count(F.when(F.col("asks"), 1)).alias("asked")).first()
    width, blocks, groups = size["width"] or 1, -(-size["n"] // BLOCK) or 1, -(-size["asked"] // QUERIES) or 1
    sums = rows.select("vector").mapInPandas(lambda b: _gram(b, width), "sums array<double>")
    cells = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()  # width ** 2 rows
    gram = np.zeros(width * width)
    gram[cells["pos"]] = cells["sum"]
    rotation = np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()
    search = Search(rotation, k)

    head = rows.orderBy(F.desc("length"), "id").limit(HEAD).select("id", "vector").toPandas()
    head_ids, head_rows = head["id"].to_numpy(np.int64), _matrix(head["vector"], width)

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            none = np.full(len(ids), -np.inf)
            found = search.best(ids, _matrix(batch["vector"], width), head_ids, head_rows, none)
            kth = found.groupby("query_id")["score"].agg(["size", "min"])
            kth = kth["min"].where(kth["size"] == k)
            bound = batch["id"].map(kth).astype(float)
            # Squared, like the lengths, and a little less than exact for the rounding.
            least = bound.clip(lower=0).fillna(0) ** 2 / batch["length"].clip(lower=1) * (1 - 1e-9)
            yield batch.assign(bound=bound, length=least)

    asked = rows.where("asks").dropDuplicates(["id"]).select("id", "vector", "length").mapInPandas(
        bounded, "id long, vector array<long>, length double, bound double"
    )
    asked = materialize(spark, asked)
    block_ends, group_ends = even_cuts(rows, "length", blocks), even_cuts(asked, "length", groups)
    hashed = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    own_group, own_block = dealt(group_ends)("length", hashed), dealt(block_ends)("length", hashed)
    # Blocks that reach a query's least length, and groups whose least length a vector reaches.
    to_blocks = F.explode(F.sequence(passed(block_ends, "left")("length"), F.lit(blocks - 1)))
    to_groups = F.explode(F.sequence(F.lit(0), passed(group_ends, "right")("length")))
    queries = asked.select(own_group.alias("group"), "length", "id", "vector", "bound", F.lit(True).alias("asks")).select(
        "group", to_blocks.alias("block"), "id", "vector", "bound", "asks"
    )
    against = rows.select(own_block.alias("block"), "length", "id", "vector").select(
        to_groups.alias("group"), "block", "id", "vector", F.lit(None).cast("double").alias("bound"), F.lit(False).alias("asks")
    )

    def meet(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy()
        q, v = tile[asks], tile[~asks]
        bounds = q["bound"].fillna(-np.inf).to_numpy()
        return search.best(q["id"].to_numpy(), _matrix(q["vector"], width), v["id"].to_numpy(), _matrix(v["vector"], width), bounds)

    found = queries.unionByName(against).groupBy("group", "block").applyInPandas(meet, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
