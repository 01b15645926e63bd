"""Vector codes against plain k-means with all distances."""

from __future__ import annotations

import math

import numpy as np

from logsift.llm import vector_codes
from logsift.llm.queries import vector_code_table
from tests.support import data_dir


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for turn in range(rounds + 1):
        far = ((cut[:, None] - books) ** 2).sum(axis=3)
        codes = far.argmin(axis=1)
        for p in range(parts if turn < rounds else 0):
            for k in set(codes[:, p]):
                own = cut[codes[:, p] == k, p]
                books[k, p] = own.sum(axis=0) // len(own)
    return codes, far.min(axis=1).sum(axis=1), books.swapaxes(0, 1)


def test_balls_and_rings_lose_no_nearer_entry():
    draw = np.random.default_rng(5)
    for spread in (2, 30, 3000):  # small spreads give many ties and equal entries
        book, parts = draw.integers(-spread, spread, (40, 3)), draw.integers(-spread, spread, (4000, 3))
        far = ((parts[:, None] - book) ** 2).sum(axis=2)
        for last in (None, far.argmin(axis=1), draw.integers(0, 40, 4000)):
            code, best = vector_codes.nearest(parts, book, last)
            assert np.array_equal(code, far.argmin(axis=1)) and np.array_equal(best, far.min(axis=1))


def test_odd_vectors(spark):
    draw = np.random.default_rng(2)
    good = [(i, [float(x) for x in draw.normal(size=8)], i % 2 or None) for i in range(200)]
    bad = [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 8, 1), (903, [math.inf] * 8, None)]
    short = [(200, [0.5, -0.25], 7), (201, [], 7), (202, [1e30] * 8, 7)]
    kind = "vec_id long, vector array<double>, label int"
    rows = spark.createDataFrame(good + bad + short, kind).selectExpr("*", "vec_id as code", "vec_id as _group").repartition(3)
    coded, books = vector_codes.compress(rows, "vec_id", "vector", "label", 256, parts=4, entries=16, rounds=3)
    whole = np.zeros((203, 8), np.int64)
    for i, vector, _ in good + short:
        whole[i, : len(vector)] = [max(-(2**20), min(2**20, math.floor(256 * x))) for x in vector]
    codes, error, want_books = plain(whole, 4, 16, 3)
    found = vector_codes.with_group_error(coded, "label").collect()
    assert np.array_equal(books, want_books) and len(found) == 203
    label = {i: k for i, _, k in good + short}
    for r in found:
        assert (list(r["code"]), r["error"]) == (codes[r["id"]].tolist(), error[r["id"]])
        assert r["label_error"] == sum(e for i, e in enumerate(error) if label[i] == label[r["id"]])
    none, books = vector_codes.compress(rows.limit(0), "vec_id", "vector", "label", 256, 4, 16, 2)
    assert vector_codes.with_group_error(none, "label").collect() == [] and books.size == 0


def test_every_usable_vector_has_a_code(spark):
    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    codes, error, _ = plain(np.array([[math.floor(256 * x) for x in r["embedding"]] for r in rows]), 16, 64, 2)
    found = vector_code_table(spark, folder).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["code"], r["error"]) for r in found] == [
        (r["vec_id"], bytes(c.tolist()).hex(), e) for r, c, e in zip(rows, codes, error)
    ]
