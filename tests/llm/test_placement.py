"""Mixing, sharding and packing: the laws that their results promise."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm import hilbert, mixing, packing
from logsift.llm.queries import packed_sequences, tokenizer_path


def test_schedule_keeps_every_lane_within_a_block_of_its_share():
    draw = np.random.default_rng(2)
    for _ in range(20):
        quotas = draw.integers(1, 40, draw.integers(1, 12))
        order = mixing.fair_order(quotas, quotas)
        slot = np.argsort(order, kind="stable")
        lane, block = order[slot], np.concatenate([np.arange(q) for q in quotas])
        assert (np.bincount(order) == quotas).all()
        release, deadline = block * quotas.sum() // quotas[lane], -(-(block + 1) * quotas.sum() // quotas[lane])
        assert (release <= slot).all() and (slot < deadline).all()
        given = np.zeros((len(quotas), quotas.sum()))
        given[lane, slot] = 1
        fair = np.outer(quotas / quotas.sum(), np.arange(1, quotas.sum() + 1))
        assert (abs(given.cumsum(axis=1) - fair) < 1).all()


def test_deviation_from_exact_weights_does_not_grow():
    weights = np.array([1 / 3, 0.0001, *np.random.default_rng(5).dirichlet(np.ones(18)) * (2 / 3 - 0.0001)])
    blocks = np.ceil(weights * 300_000).astype(np.int64) + 1
    table = mixing.Timetable(blocks, weights)
    lane, block = np.repeat(np.arange(20), blocks), np.concatenate([np.arange(n) for n in blocks])
    release, deadline, slot = table.look_up(lane, block).T
    assert sorted(slot) == list(range(blocks.sum())) and table.on_target >= 300_000
    assert (release <= slot).all() and (slot < deadline).all()
    order = lane[np.argsort(slot)][: table.on_target]
    for i, weight in enumerate(weights):
        assert abs(np.cumsum(order == i) - weight * np.arange(1, len(order) + 1)).max() < 1.001


@pytest.mark.parametrize("weights", [None, {"s0": 3.0, "s1": 1.0}])
def test_mix_places_every_block_once(odd_docs, no_docs, weights):
    size, key = F.octet_length("text"), F.xxhash64("doc_id")
    rows = mixing.mix_sources(odd_docs, "source", size, key, weights, block=100, lanes=2).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    lanes = defaultdict(set)
    for r in rows:
        lanes[r["slot"]].add((r["lane"], r["block"]))
    assert all(len(blocks) == 1 for blocks in lanes.values())
    assert mixing.mix_sources(no_docs, "source", size, key, weights).count() == 0


def test_sources_without_a_lane_keep_their_weights(spark):
    weights = {f"w{i}": 1.0 + i % 4 for i in range(24)}
    total = sum(weights.values())
    rows = [(f"{name}-{i}", name) for name, weight in weights.items() for i in range(int(20 * weight))]
    docs = spark.createDataFrame(rows, "id string, source string")
    mixed = mixing.mix_sources(docs, "source", F.lit(100), F.xxhash64("id"), weights, block=100, lanes=5).collect()
    order = np.array([r["source"] for r in sorted(mixed, key=lambda r: r["slot"])])
    assert len({r["slot"] for r in mixed}) == len(mixed) == len(rows)
    for name, weight in weights.items():
        assert abs(np.cumsum(order == name) - weight / total * np.arange(1, len(order) + 1)).max() < 2


def test_numbered_and_missing_sources_are_mixed(spark):
    docs = spark.createDataFrame([(i, i % 3 or None) for i in range(60)], "id long, source int")
    rows = mixing.mix_sources(docs, "source", F.lit(10), F.xxhash64("id"), {None: 2.0, 1: 1.0, 2: 1.0}, block=10).collect()
    first = [r["source"] for r in sorted(rows, key=lambda r: r["slot"])][:40]
    assert len(rows) == 60 and [first.count(x) for x in (None, 1, 2)] == [20, 10, 10]


def test_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        index = hilbert.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_gapless_and_prune(spark, odd_docs, no_docs, scratch):
    sharded = hilbert.shard_by_curve(odd_docs, hilbert.text_grid(odd_docs), 7, F.xxhash64("doc_id"))
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r["shard"]].append((r["slot"], r["curve"]))
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == odd_docs.count() and max(sizes) - min(sizes) <= 1 and sorted(slots) == list(range(7))
    for v in slots.values():
        assert [s for s, _ in sorted(v)] == list(range(len(v)))
    assert [c for k in sorted(slots) for _, c in sorted(slots[k])] == sorted(c for v in slots.values() for _, c in v)
    hilbert.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == odd_docs.count()
    assert hilbert.shard_by_curve(no_docs, hilbert.text_grid(no_docs), 7, F.xxhash64("doc_id")).count() == 0


def test_a_source_lies_in_few_shards(spark):
    draw = np.random.default_rng(6)
    rows = [(i, f"site-{draw.integers(16):02}", "abcd"[draw.integers(4)], "x" * int(2 ** draw.uniform(0, 14))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    sharded = hilbert.shard_by_curve(docs, hilbert.text_grid(docs), 40, F.xxhash64("doc_id"))
    spans = sharded.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect()
    opened = [sum(r["low"] <= f"site-{i:02}" <= r["high"] for r in spans) for i in range(16)]
    assert len(spans) == 40 and np.mean(opened) < 16


def test_ids_equal_those_of_the_tokenizer():
    # Made-up texts with odd spacing, special tokens and rare characters.
    texts = ["", " ", "a", "It's  two   spaces", "tab\t \n\n x ", "don't we'll 12 345!", "é漢字🙂 ²Ⅷ", "x<|endoftext|> y", "\0 a\0b c", " lead", "a  b c", "z" * 5000]
    own, other = packing.TokenIds(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids, text


def test_texts_are_encoded_whole_and_short_copies_once():
    own, calls = packing.TokenIds(tokenizer_path()), []
    encode = own.bpe.encode_to_numpy
    own.bpe.encode_to_numpy = lambda text, **options: calls.append(text) or encode(text, **options)
    short, long = "not found here", "one two three " * 200
    assert own.encode(short) == own.encode(short) and own.encode(long) == own.encode(long)
    assert calls == [short, long, long]


def test_packing_is_gapless_and_near_the_bound(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null")
    rows = packing.pack_sequences(docs, tokenizer_path(), capacity=64).collect()
    encode = Tokenizer.from_file(tokenizer_path())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id in (100, 103, 130):
        ids = np.array(encode.encode(texts[doc_id], add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 64 for r in own[1:])
        assert all(r["ids"] == ids[r["start"] : r["start"] + r["length"]].tolist() for r in own)
    assert packing.pack_sequences(no_docs, tokenizer_path()).count() == 0


def test_workers_keep_no_texts_after_packing(spark, odd_docs):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(packing._token_ids(tokenizer_path()).known)]})

    docs = odd_docs.select("doc_id", "text")
    packing.tokenize_pieces(docs, tokenizer_path(), 64, 2, "doc_id", "text").write.format("noop").mode("overwrite").save()
    assert all(row["n"] == 0 for row in spark.range(0, 8, 1, 4).mapInArrow(remembered, "n long").collect())


def test_packing_runs_one_python_function_in_a_stage(odd_docs):
    """Functions of different kinds each take a worker of their own, and idle workers keep their memory."""
    packed = packing.pack_sequences(odd_docs.select("doc_id", "text"), tokenizer_path(), capacity=64)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"EvalPython|MapInArrow", plan)) == 1


def test_checksums_are_those_of_the_packed_ids(spark, odd_docs, scratch):
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    encode = Tokenizer.from_file(tokenizer_path())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()}
    rows = packed_sequences(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        ids = np.array(encode.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2], "<u4")
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())


def fewest(sizes, capacity):
    """Fewest bins by trying all placements."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + sizes[i] <= capacity:
                bins[j] += sizes[i]
                place(i + 1, bins)
                bins[j] -= sizes[i]
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    draw = np.random.default_rng(4)
    for _ in range(150):
        capacity = int(draw.integers(8, 20))
        sizes = sorted(draw.integers(1, capacity + 1, 7).tolist(), reverse=True)
        counts = np.bincount(sizes, minlength=capacity + 1)
        found = packing.dominating_set(sizes[0], counts, capacity)
        if found:
            rest = list((Counter(sizes) - Counter(found)).elements())
            assert sum(found) <= capacity and 1 + fewest(sorted(rest, reverse=True), capacity) == fewest(sizes, capacity)
        assert packing.plan_sequences(counts, capacity).sequences <= fewest(sizes, capacity) + 1
