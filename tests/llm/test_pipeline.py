"""The corpus pipeline over odd documents: each stage keeps the columns and its decisions hold."""

from __future__ import annotations

from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from logsift.llm import simhash
from logsift.llm.queries import tokenizer_path


def test_stages_keep_columns_and_take_effect(spark, odd_docs, scratch):
    docs, texts = odd_docs, []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if name != "packing":
            assert docs.columns == odd_docs.columns
            texts.append(Counter(r["text"] for r in docs.select("text").collect()))
    language, exact, near, mixed = texts
    assert not any((t or "").strip() == "" for t in language) and sum(language.values()) == odd_docs.count() - 3
    assert set(exact) == set(language)
    # Also of rows that repeat an id one is kept.
    assert sum(exact.values()) == len(exact)
    codes = [simhash.fingerprint(t, 3) for t in near]
    assert all((a ^ b).bit_count() > 2 for i, a in enumerate(codes) for b in codes[:i])
    assert mixed == near
    packed = docs.collect()
    assert len({(r["doc_id"], r["piece"]) for r in packed if r["doc_id"] is not None}) >= len(near) - 1
    assert all(r["read_order"] is not None for r in packed)
    # The output alone spells out every document: its pieces' ids, in order, up to the end token.
    tokens, spelled = Tokenizer.from_file(tokenizer_path()), defaultdict(list)
    pieces = {(r["doc_id"], r["piece"]): r["ids"] for r in packed if r["doc_id"] is not None}
    for (doc_id, _), ids in sorted(pieces.items()):
        spelled[doc_id] += ids
    assert all(ids[-1] == 2 and tokens.decode(ids[:-1]) in near for ids in spelled.values())


def test_equal_texts_are_kept_once_whatever_their_ids(spark, scratch):
    # Made-up rows: a table loaded twice, and texts without ids.
    rows = [(1, "one"), (2, "two"), (1, "one"), (2, "two"), (None, "three"), (None, "three"), (3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, scratch).collect()
    assert sorted(r["text"] for r in kept) == ["one", "three", "two"]
    assert {r["text"]: r["doc_id"] for r in kept} == {"one": 3, "two": 2, "three": None}


def test_no_documents_give_no_sequences(spark, no_docs, scratch):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
