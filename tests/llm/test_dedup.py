"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from logsift.llm import components, exact_dedup, simhash


def grouped(n, near):
    """Smallest member of each position's group, by repeated relabelling."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if near(a, b) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return label


def test_filters_keep_every_fingerprint_and_count():
    draw = np.random.default_rng(1)
    for n in (1, 7, 8, 500):
        prints = np.unique(draw.integers(0, 1 << 52, n, dtype=np.uint64)) | np.uint64(9 << 52)
        counts = draw.integers(1, 4, len(prints))
        got = exact_dedup.unpack_filter(9, exact_dedup.pack_filter(prints, counts))
        assert np.array_equal(got[0], prints) and np.array_equal(got[1], counts)
        both = exact_dedup.merge_counts([got, (prints, counts)])
        assert np.array_equal(both[0], prints) and np.array_equal(both[1], 2 * counts)


def test_exact_copies_match_a_plain_grouping(odd_docs, no_docs):
    got = exact_dedup.mark_copies(odd_docs).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r["text"] or ""].append(r)
    assert len(got) == odd_docs.count()
    for text, rows in groups.items():
        keep = max((r["doc_id"] for r in rows if r["doc_id"] is not None), default=None)
        for r in rows:
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(rows), r["doc_id"] == keep)
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.mark_copies(no_docs).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text):
        words = [w for w in text.encode().lower().split()]
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    for text in ("", " \n", "One", "one two", "A b C d e f A b c", "Ä ä x\x0by z   w"):
        assert simhash.fingerprint(text, 3) == plain(text)


def test_trie_join_finds_exactly_the_close_codes(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [c ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, k, replace=False))) for c in base for k in (1, 2, 2, 3, 4)]
    codes = np.unique(np.concatenate([base, np.array(flips, np.uint64)]))
    for distance in (1, 2, 3):
        want = grouped(len(codes), lambda a, b: int(codes[a] ^ codes[b]).bit_count() <= distance)
        frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long").repartition(3)
        roots = {r["node"]: r["root"] for r in components.component_roots(simhash.near_links(frame, distance)).collect()}
        found = [roots.get(c, c) for c in codes.view(np.int64).tolist()]
        same = lambda labels: {tuple(i for i, x in enumerate(labels) if x == y) for y in labels}
        assert same(found) == same(want)


def test_long_chains_and_hubs_are_one_component(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)]
    links = spark.createDataFrame(chain, "a long, b long")
    roots = {r["node"]: r["root"] for r in components.component_roots(links).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 300)}
    assert components.component_roots(links.limit(0)).count() == 0


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    codes = [int(r["fingerprint"], 16) for r in rows]
    label = grouped(len(rows), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    for r, group in zip(rows, label):
        assert r["component_id"] == min(x["doc_id"] for x, y in zip(rows, label) if y == group and x["doc_id"] is not None)
    blank = {r["doc_id"]: r["component_id"] for r in rows if int(r["fingerprint"], 16) == 0}
    assert blank == {100: 100, 101: 100, 102: 100}
    assert simhash.near_duplicates(no_docs).count() == 0
