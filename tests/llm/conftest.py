"""Documents that the tests build, with odd rows: nulls, blanks, repeats, a very long text, clashing columns."""

from __future__ import annotations

import random

import pytest

LONG = "lorem ipsum dolor " * 30_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    # Made-up texts.
    draw = random.Random(3)
    words = ["red", "green", "blue", "stone", "river", "cloud", "lamp", "door"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "en", "s0"), (102, " \t\n", "en", "s1"), (103, LONG, "en", "s0")]
    rows += [(104 + i, texts[0], "en", "s1") for i in range(20)] + [(130, "ÄÖ é 漢字 🙂", "de", "s2"), rows[5], (None, texts[1], "en", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    extra = ["score", "kept", "slot", "shard", "component_id", "a", "b", "node", "code", "length", "_id", "_size", "_key", "_row", "dropped"]
    return frame.selectExpr("*", *[f"doc_id as {name}" for name in extra]).repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
