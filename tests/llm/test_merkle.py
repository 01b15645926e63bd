"""Manifest proofs against trees built level by level in one list."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i : i + 3])) for i in range(0, len(last), 3)])
    return levels


def plain_siblings(levels, at):
    out = []
    for level in levels[:-1]:
        start = at - at % 3
        out += level[start:at] + level[at + 1 : start + 3]
        at //= 3
    return out


@pytest.mark.parametrize("height", range(8))
def test_addresses_fill_the_block_and_keep_lower_subtrees_together(height):
    places = [merkle.address(height, depth, np.arange(3**depth)) for depth in range(height + 1)]
    assert sorted(np.concatenate(places).tolist()) == list(range((3 ** (height + 1) - 1) // 2))
    if height:
        below = (height - 1) // 2 + 1  # the lower half's roots
        size = (3 ** (height - below + 1) - 1) // 2
        for i, root in enumerate(places[below]):
            inside = places[height][i * 3 ** (height - below) : (i + 1) * 3 ** (height - below)]
            assert (inside >= root).all() and (inside < root + size).all()


@pytest.mark.parametrize("size, groups", [(1, 1), (9, 1), (2200, 1), (3000, 900)])
def test_proofs_match_plain_trees(spark, size, groups):
    # Group 0 has more leaves than a block, and 900 groups make the tree over them larger than one too.
    rows = [(i, None if i % 3 == 1 and groups == 1 else f"g{max(0, i - size + groups)}", f"text {i}") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    changed = F.when(F.col("doc_id") % 7 == 3, "other").otherwise(F.col("text"))
    found = merkle.verify_documents(
        docs, "doc_id", "source", merkle.leaf_digest("doc_id", "text"), merkle.leaf_digest("doc_id", changed)
    ).collect()
    by_group = {}
    for i, group, text in rows:
        by_group.setdefault(group, []).append((i, digest(f"{len(str(i))}:{i}{len(text)}:{text}")))
    names = sorted(by_group, key=lambda g: (g is not None, g))
    trees = {g: plain_levels([leaf for _, leaf in by_group[g]]) for g in names}
    top = plain_levels([trees[g][-1][0] for g in names])
    want = {
        i: (leaf, trees[g][-1][0], top[-1][0], "".join(plain_siblings(trees[g], k) + plain_siblings(top, n)), i % 7 != 3)
        for n, g in enumerate(names)
        for k, (i, leaf) in enumerate(by_group[g])
    }
    assert len(found) == size
    assert {r["id"]: (r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in found} == want
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_odd_documents(odd_docs, no_docs):
    leaf = merkle.leaf_digest("doc_id", "text")
    found = merkle.verify_documents(odd_docs, "doc_id", "source", leaf, leaf).collect()
    assert len(found) == odd_docs.count() and all(r["verified"] for r in found)
    assert len({r["root"] for r in found}) == 1 and any(r["id"] is None for r in found)
    assert merkle.verify_documents(no_docs, "doc_id", "source", leaf, leaf).collect() == []
