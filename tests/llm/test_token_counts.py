"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from logsift.llm.queries import PIECES, document_tokens
from logsift.llm.token_counts import TokenCounter, token_count
from tests.support import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


@pytest.fixture(scope="module")
def library():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(model.encode(text or "", num_threads=1))


def test_any_characters_and_long_runs(library):
    draw = random.Random(1)
    texts = ["", "\n", "a\0b", "<s> </s> <0x0A>", "\r\n\t", "▁a▁▁b", " \n", "ﬁ é 漢字🙂"]
    texts += [head + char * n + tail for char in " =a" for n in range(1, 70) for head, tail in (("", ""), ("x", "y"), ("", "\n"))]
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ACGT", "the and ", "ab ", "  etaoin\nüé漢▁"):
        texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 200))) for _ in range(300)]
        texts.append("".join(draw.choice(letters) for _ in range(50_000)))
    texts += [" " * 200_000, "=" * 99_999]
    assert TokenCounter(MODEL).count(texts).tolist() == [library(t) for t in texts]


def test_odd_documents(spark, odd_docs, no_docs, library):
    rows = odd_docs.select("text", token_count("text", MODEL).alias("n")).collect()
    assert len(rows) == odd_docs.count() and all(r["n"] == library(r["text"]) for r in rows)
    assert no_docs.select(token_count(F.col("text"), MODEL)).count() == 0


def test_every_document_has_its_sizes(spark, library):
    folder = data_dir("odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_tokens(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {
        i: (len((t or "").encode()), n := library(t), n > 4096) for i, t in texts.items()
    }
