"""Word-level language identification with a linear-chain conditional random field.

Every word is scored for each language from hashed features: the word itself (a
learned lexicon), its first and last three bytes, and all byte trigrams.  Learned
transitions tie neighbouring words together, so short or ambiguous words follow their
surroundings while real switches of language inside a text are kept.
Forward-backward gives each word's probabilities; runs of words of one language are a
text's spans, and its main language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import STEP, Words, grouped, split_words, spread, word_hashes

BITS = 18
UNKNOWN = "und"
#: The words that ``split_words`` finds, in a text as it was given.
WORD = re.compile("[A-Za-z'\x80-\U0010ffff]+")
#: Characters whose features, and whose chains, are held at once.
FEATURES, CHAINS = 250_000, 1_000_000
#: Words in a training chain, and words in a row taken from one document.
CHAIN, RUN = 48, 16


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flat feature numbers and where each word's begin."""
    data, start, stop = words.data.astype(np.uint64), words.start, words.stop
    tri = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    count = stop - start + 3  # trigrams with a blank at either end, the word, two affixes
    first = np.cumsum(count) - count
    place = np.arange(int(count.sum())) - np.repeat(first, count)
    values = tri[np.minimum(np.repeat(start, count) + place - 1, len(tri) - 1)]
    last = first + count - 1
    values[last] = word_hashes(words)
    values[last - 1] = tri[start] | np.uint64(1 << 24)
    values[last - 2] = tri[np.maximum(stop - 3, 0)] | np.uint64(2 << 24)
    return (spread(values * STEP) >> np.uint64(64 - BITS)).astype(np.int64), first


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and expected moves between languages.

    ``scores`` has a row per word, chain ``i`` being rows ``first[i]:first[i + 1]``.
    All chains advance together, longest first, so a step covers those still running.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves).astype(scores.dtype)
    ahead, behind, expected = np.empty_like(emit), np.ones_like(emit), np.zeros_like(step)
    state = None
    for t, n in enumerate(running):
        at = begin[:n] + t
        state = emit[at] if state is None else emit[at] * (state[:n] @ step)
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        later = emit[at] * behind[at]
        back = later @ step.T
        norm = back.sum(axis=1, keepdims=True)
        behind[at - 1] = back / norm
        total = (ahead[at - 1] * back).sum(axis=1, keepdims=True)
        expected += (ahead[at - 1] / total).T @ later * step
    found = ahead * behind
    return found / found.sum(axis=1, keepdims=True), expected


@dataclass
class Model:
    """Languages, a weight per feature and language, and scores of moves between languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all words, and where each text's words begin."""
        scores, sizes = [np.zeros((0, self.weights.shape[1]), np.float32)], []
        for group in grouped(texts, FEATURES):
            words = split_words(group)
            sizes.append(np.diff(words.first))
            if len(words.start):
                feature, first = word_features(words)
                scores.append(np.add.reduceat(self.weights[feature], first, axis=0))
        return np.concatenate(scores), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)

    def predict(
        self, texts: list[str], with_spans: bool = False
    ) -> tuple[list[str], np.ndarray, list[list[tuple[int, int, str, float]]]]:
        """Language of each text, the share of its words that speak for it, and its spans if asked for.

        Spans (start, end, language, probability) follow each other without gaps, in
        characters.  Their probability is the mean of their words'.
        """
        names, shares, spans = [], [], []
        for group in grouped(texts, CHAINS):
            scores, first = self.emissions(group)
            found, _ = forward_backward(scores, first, self.moves)
            total = np.concatenate([np.zeros((1, self.weights.shape[1])), np.cumsum(found, axis=0, dtype=float)])
            share = np.diff(total[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
            best = share.argmax(axis=1)
            label = found.argmax(axis=1)
            switches = np.flatnonzero(np.diff(label)) + 1
            inner = zip(np.searchsorted(switches, first[:-1], side="right"), np.searchsorted(switches, first[1:]))
            for text, i, row, begin, end, (low, high) in zip(group, best, share, first, first[1:], inner):
                known = bool(self.languages) and row[i] > 0 and any(map(str.isalpha, text))
                names.append(self.languages[i] if known else UNKNOWN)
                shares.append(min(1.0, float(row[i])) if known else 0.0)
                if with_spans:
                    spans.append(self._spans(text, label, total, [begin, *switches[low:high], end]) if known else [])
        return names, np.array(shares), spans

    def _spans(self, text: str, label: np.ndarray, total: np.ndarray, cuts: list[int]) -> list[tuple[int, int, str, float]]:
        """Spans of a text whose words ``cuts`` divides into runs of one language."""
        places = [m.start() for m in WORD.finditer(text)] if len(cuts) > 2 else []
        edges = [0, *(places[cut - cuts[0]] for cut in cuts[1:-1]), len(text)]
        return [
            (start, end, self.languages[k := label[a]], min(1.0, float(total[b, k] - total[a, k]) / int(b - a)))
            for start, end, a, b in zip(edges, edges[1:], cuts, cuts[1:])
        ]


def fit(texts: list[str], labels: list[str], rounds: int = 3, rate: float = 0.2) -> Model:
    """Maximises the likelihood of code-switched chains spliced from the labelled texts.

    Runs of words of all texts are shuffled and joined to chains, so the transitions
    see both staying and switching.  Step sizes adapt per weight (AdaGrad).
    """
    languages = sorted(set(labels))
    k = max(1, len(languages))
    model = Model(languages, np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)))
    if k < 2:
        model.weights += 1e-3
        return model
    feature, sizes, gold, runs, done = [], [], [], [], 0
    for group in grouped(texts, FEATURES):
        words = split_words(group)
        if len(words.start):
            values, first = word_features(words)
            feature.append(values.astype(np.int32))
            sizes.append(np.diff(first, append=len(values)))
            gold.append(np.array([languages.index(x) for x in labels[done : done + len(group)]])[words.text])
            runs.append((words.text + done) * 2**32 + (np.arange(len(words.text)) - words.first[words.text]) // RUN)
        done += len(group)
    if not feature:
        return model
    feature, sizes, gold, runs = (np.concatenate(x) for x in (feature, sizes, gold, runs))
    starts = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(runs, prepend=-1))
    pieces = np.split(np.arange(len(gold)), cuts[1:])
    draw = np.random.default_rng(7)
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full((k, k), 1e-6)
    for _ in range(rounds):
        order = np.concatenate([pieces[i] for i in draw.permutation(len(pieces))])
        for at in range(0, len(order), CHAIN * 256):
            words = order[at : at + CHAIN * 256]
            first = np.append(np.arange(0, len(words), CHAIN), len(words))
            count = sizes[words]
            begin = np.cumsum(count) - count
            used = feature[np.repeat(starts[words] - begin, count) + np.arange(count.sum())]
            found, expected = forward_backward(np.add.reduceat(model.weights[used], begin, axis=0), first, model.moves)
            truth = np.eye(k)[gold[words]]
            rows, place = np.unique(used, return_inverse=True)
            error = np.repeat(truth - found, count, axis=0)
            step = np.stack([np.bincount(place, error[:, i], len(rows)) for i in range(k)], axis=1) / len(first)
            squares[rows] += step**2
            model.weights[rows] += rate * step / np.sqrt(squares[rows])
            inner = np.setdiff1d(np.arange(1, len(words)), first)
            step = (truth[inner - 1].T @ truth[inner] - expected) / len(first)
            move_squares += step**2
            model.moves += rate * step / np.sqrt(move_squares)
    return model


def train(sample: DataFrame) -> Model:
    """Fits the model to rows (text, label) in one task; the caller bounds the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        model = fit([text for text, _ in rows], [label for _, label in rows])
        parts = [("\n".join(model.languages)).encode(), model.weights.tobytes(), model.moves.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([i]) for i in parts], names=["languages", "weights", "moves"])

    one = sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    row = one.mapInArrow(run, "languages binary, weights binary, moves binary").first()
    if row is None or not row["languages"]:
        return Model([], np.zeros((1 << BITS, 1), np.float32), np.zeros((1, 1)))
    languages = row["languages"].decode().split("\n")
    k = len(languages)
    return Model(
        languages, np.frombuffer(row["weights"], np.float32).reshape(-1, k), np.frombuffer(row["moves"]).reshape(k, k)
    )


def language_of(text: Column, model: Model, with_spans: bool = False) -> Column:
    """Struct (lang, score) of a text column: its main language and that language's share of all words.

    ``with_spans`` adds ``spans``, which tells where which language is used, as an array of
    (start, end, lang, probability).  ``lang`` is "und", with score 0 and no spans, for null texts
    and those without a letter, and for all texts if the model has seen no labelled text.
    """
    fields = ("start", "end", "lang", "probability")
    spans_type = "array<struct<start: long, end: long, lang: string, probability: double>>"

    @F.pandas_udf("lang string, score double" + (f", spans {spans_type}" if with_spans else ""))
    def predict(values: pd.Series) -> pd.DataFrame:
        names, shares, spans = model.predict(values.tolist(), with_spans)
        found = pd.DataFrame({"lang": names, "score": shares})
        return found.assign(spans=[[dict(zip(fields, s)) for s in x] for x in spans]) if with_spans else found

    return predict(F.coalesce(text, F.lit("")))
