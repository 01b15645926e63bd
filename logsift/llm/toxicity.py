"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

Training is FTRL-proximal (McMahan and others, Ad click prediction, 2013): every
coordinate has its own learning rate, and the L1 term keeps weights at exactly zero
until they are well supported, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import STEP, grouped, split_words, spread, word_hashes

BITS = 20
#: Characters whose features are held at once.
GROUP = 2_000_000


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, pair of neighbours, and pair with one word between."""
    words = split_words(texts)
    own = word_hashes(words)
    hashes, of = [own], [words.text]
    for gap in (1, 2):
        same = words.text[gap:] == words.text[:-gap]
        hashes.append(spread(own[:-gap] * STEP + own[gap:] + np.uint64(gap))[same])
        of.append(words.text[gap:][same])
    return np.concatenate(of), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Model:
    """Bias and the weights that are not zero."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each text; every feature counts once a text."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.index] = self.weight
        out = []
        for group in grouped(texts, GROUP):
            text, feature = features(group)
            used = table[feature] != 0
            pairs = np.unique(text[used] << BITS | feature[used])
            total = np.bincount(pairs >> BITS, table[pairs & (1 << BITS) - 1], len(group))
            out.append(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[str], labels: np.ndarray, rate: float = 1.0, l1: float = 4.0, l2: float = 0.0, rounds: int = 3) -> Model:
    """FTRL-proximal over the texts in order, ``rounds`` times.

    Without labels of both kinds there is nothing to learn and all scores are 0 or 1.
    """
    if len(set(labels.tolist())) < 2:
        return Model(30.0 if len(labels) and labels[0] else -30.0, np.zeros(0, np.int64), np.zeros(0))
    rows, at = [], 0
    for group in grouped(texts, GROUP):
        text, feature = features(group)
        pairs = np.unique(text << BITS | feature)
        cuts = np.searchsorted(pairs >> BITS, np.arange(1, len(group)))
        rows += np.split((pairs & (1 << BITS) - 1).astype(np.int32), cuts)
        at += len(group)
    bias_at = 1 << BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)

    def weights(at: np.ndarray, shrink: np.ndarray | float) -> np.ndarray:
        moved = np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0)
        return -moved / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(rounds):
        for row, label in zip(rows, labels):
            at = np.append(row, bias_at)
            shrink = np.full(len(at), l1)
            shrink[-1] = 0  # the bias is free
            now = weights(at, shrink)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            more = n[at] + error**2
            z[at] += error - (np.sqrt(more) - np.sqrt(n[at])) / rate * now
            n[at] = more
    every = np.arange(bias_at)
    table = weights(every, l1)
    index = np.flatnonzero(table)
    return Model(float(weights(np.array([bias_at]), 0.0)[0]), index, table[index])


def train(sample: DataFrame) -> Model:
    """Fits the model to rows (text, label 0 or 1) in one task; the caller bounds the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        model = fit([text for text, _ in rows], np.array([label for _, label in rows]))
        index = np.append(model.index, -1)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(np.append(model.weight, model.bias))], names=["index", "weight"])

    one = sample.select("text", F.col("label").cast("int")).repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    found = one.mapInArrow(run, "index long, weight double").toPandas()
    if not len(found):
        return fit([], np.zeros(0))
    bias = found["index"] == -1
    return Model(float(found.weight[bias].iloc[0]), found["index"][~bias].to_numpy(), found.weight[~bias].to_numpy())


def toxicity(text: str | Column, model: Model) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(values.tolist()))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
