"""The corpus jobs, run whole over tables with nulls and repeats, against plain versions of what they return."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import xxhash

from logsift.llm import queries
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


@pytest.fixture(scope="module")
def texts(folder):
    return dict(_table(folder, "documents", "doc_id, text"))


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder, texts):
    prints = {doc_id: _fingerprint(text) for doc_id, text in texts.items()}
    values = np.array(list(prints.values()), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    ids = np.array(list(prints))
    group = ids.copy()
    while True:
        lower = np.where(near, group[None, :], ids.max()).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    rows = queries.near_duplicate_groups(spark, folder).collect()
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows}
    assert len(rows) == len(texts)
    assert got == {i: (f"{prints[i]:016x}", g) for i, g in zip(ids.tolist(), group.tolist())}


def test_exact_copies(spark, folder, texts):
    same = defaultdict(list)
    for doc_id, text in texts.items():
        same[text or ""].append(doc_id)
    want = {
        (i, max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids
    }
    rows = queries.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == want


def test_curve_shards(spark, folder, texts):
    rows = queries.curve_shards(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_best_inner_products(spark, folder):
    vectors = {}
    for vec_id, vector in _table(folder, "embeddings", "vec_id, embedding"):
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            vectors[vec_id] = np.floor(64 * np.array(vector, float)).astype(np.int64)
    ids, matrix = np.array(list(vectors)), np.stack(list(vectors.values()))
    want = set()
    for query in ids[ids % 20 == 0]:
        ranked = sorted((-int(s), int(i)) for s, i in zip(matrix @ vectors[query], ids) if i != query)[:20]
        want |= {(int(query), rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    rows = queries.best_inner_products(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want


ASSIGNED = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def _surface(text):
    spans = [("assign", m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    spans.sort(key=lambda s: (s[1][0], order.index(s[0])))
    kinds = [kind for kind, _ in spans]
    places = ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in spans)
    return (*(kinds.count(k) for k in order), sha256(places.encode()).hexdigest())


def test_secret_findings(spark, folder, texts, tmp_path):
    # Made-up credentials.
    made_up = [
        "secret=token: abcdefgh", "paſſword=abcdefgh", "toKen=abcdefgh", "API_KEY = 'abc' apikey:abcdefg",
        "🙂 AKIA" + "Q7" * 9 + " " + "0123456789abcdef" * 2 + " passwd=" + "deadbeef" * 4, None, "",
    ]
    rows = [*texts.items(), *enumerate(made_up, 10**9)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    got = queries.secret_findings(spark, str(tmp_path)).select(*columns).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(doc_id, *_surface(text or "")) for doc_id, text in rows}


def test_toxicity_scores(spark, folder, texts):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert r["held_out"] == _held_out(r["doc_id"]) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_document_languages(spark, folder, texts):
    given = dict(_table(folder, "documents", "doc_id, lang"))
    rows = queries.document_languages(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    judged = []
    for r in rows:
        spoken = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert r["held_out"] == _held_out(r["doc_id"]) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not spoken)
        if r["held_out"] and spoken and given[r["doc_id"]]:
            judged.append(r["lang_pred"] == given[r["doc_id"]])
    assert len(judged) > 50 and np.mean(judged) > 0.9


def test_source_mix(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
