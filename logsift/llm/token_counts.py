"""Token counts of whole texts under a byte-fallback BPE model, without building the tokens.

A text is cut into pre-tokens wherever no piece of the vocabulary could reach across:
before blanks and between characters that stand side by side in no piece.  Pre-tokens of many
texts are held in one flat array of symbols.  In each step every pre-token applies its pair of
lowest rank, all at once, until no pair is left; the symbols that survive are its tokens.
Counts of pre-tokens are remembered, as most words come back.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logsift.llm.words import grouped

BLANK = "▁"
#: Characters of text that are counted at once, of pre-tokens merged at once, and of pre-tokens remembered.
CHARACTERS, MERGED, REMEMBERED = 2_000_000, 1_000_000, 8_000_000
#: The rank where no pair can be merged.
NONE = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens as a sentencepiece BPE model with byte fallback does.

    Texts are taken as they are but for blanks, so models that change characters are refused.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  x ") != f"{BLANK}ﬁ{BLANK}{BLANK}x{BLANK}" or not any(
            model.is_byte(i) for i in range(model.vocab_size())
        ):
            raise ValueError(f"{path}: token counts need a model that keeps characters and falls back to bytes")
        plain = (i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self._read(scores)
        self.words = re.compile(f"{BLANK}+[^{BLANK}]*")
        self.known: dict[str, int] = {}
        self.held = 0

    def _read(self, scores: dict[str, float]) -> None:
        pieces = sorted(scores, key=lambda p: (len(p) > 1, p))
        number = {piece: i + 1 for i, piece in enumerate(pieces)}  # 0: a character that no piece holds
        letters = [p for p in pieces if len(p) == 1]
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.beside = np.zeros((len(letters) + 1,) * 2, bool)
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.span = len(pieces) + 1
        merges, early = [], np.zeros(len(ranks), bool)
        for piece, score in scores.items():
            rank = ranks[score]
            for a, b in zip(piece, piece[1:]):
                self.beside[number.get(a, 0), number.get(b, 0)] = True
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left and right:
                    merges.append((left * self.span + right, rank, number[piece]))
                    for part in (piece[:cut], piece[cut:]):
                        early[ranks[scores[part]]] |= len(part) > 1 and rank <= ranks[scores[part]]
        table = np.array(sorted(merges), np.int64).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = (np.append(column, end) for column, end in zip(table.T, (NONE, NONE, 0)))
        #: Ranks whose merge can make way for a pair that goes first.
        self.early = early
        #: Merges reach no further than this many symbols.
        self.reach = 2 * max(map(len, pieces), default=1) + 2
        self.run = self._blank_period(scores)

    def _blank_period(self, scores: dict[str, float]) -> int:
        """Length of the pieces that long runs of blanks are cut into from the left; 0 if they are not.

        They are if blanks go last and together, no piece joins two of them to
        another character, and each such length more is one more token.
        """
        runs = [len(p) for p in scores if len(p) > 1 and not p.strip(BLANK)]
        if not runs or any(p.startswith(BLANK * 2) and p.strip(BLANK) for p in scores):
            return 0
        longest, lowest = max(runs), min(scores.values())
        tokens = self._merge([BLANK * n for n in range(1, 4 * longest)])
        periodic = (tokens[longest:] == tokens[:-longest] + 1).all()
        return longest if periodic and all(scores[BLANK * n] == lowest for n in runs) else 0

    def _pairs(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each symbol with its right neighbour, and the piece that they make."""
        keys = symbols.astype(np.int64) * self.span
        keys[:-1] += symbols[1:]
        at = np.searchsorted(self.pairs, keys)
        fits = (self.pairs[at] == keys) & ~last
        return np.where(fits, self.ranks[at], NONE), self.merged[at]

    def _merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(w) for w in words])
        symbols = self.letter[codes]
        # Characters that no piece holds are written as their UTF-8 bytes.
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        tokens = np.bincount(owner[symbols == 0], size[symbols == 0], len(words)).astype(np.int64)
        last = np.append(~self.beside[symbols[:-1], symbols[1:]], True)
        last[ends - 1] = True
        part = np.cumsum(np.append(0, last[:-1]))  # parts that no piece reaches out of
        there = symbols > 0
        symbols, owner, last, part = symbols[there], owner[there], last[there], part[there]
        rank, piece = self._pairs(symbols, last)
        while len(symbols):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            lengths = np.diff(first, append=len(part))
            best = np.minimum.reduceat(rank, first)
            done = best == NONE
            np.add.at(tokens, owner[first[done]], lengths[done])
            if done.all():
                break
            here = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank != NONE))
            gap = np.diff(here, prepend=-self.reach)
            fresh = np.append(True, part[here[1:]] != part[here[:-1]])
            # Of pairs that overlap, every second one from the left is merged.
            chain = fresh | (gap > 1)
            begun = np.maximum.accumulate(np.where(chain, np.arange(len(here)), 0))
            turn = (np.arange(len(here)) - begun) % 2 == 0
            here = here[turn & (~self.early[rank[here]] | fresh | (gap >= self.reach))]
            symbols[here] = piece[here]
            last[here] = last[here + 1]
            keep = ~np.repeat(done, lengths)
            keep[here + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[here] = True
            changed[np.maximum(here - 1, 0)] = True
            symbols, owner, last, part, rank, piece, changed = (
                x[keep] for x in (symbols, owner, last, part, rank, piece, changed)
            )
            again = np.flatnonzero(changed)
            after = symbols[np.minimum(again + 1, len(symbols) - 1)]
            pairs = np.stack([symbols[again], after], axis=1).ravel()
            ends_here = np.stack([last[again], np.ones(len(again), bool)], axis=1).ravel()
            new_rank, new_piece = self._pairs(pairs, ends_here)
            rank[again], piece[again] = new_rank[::2], new_piece[::2]
        return tokens

    def _learn(self, words: set[str]) -> dict[str, int]:
        """Tokens of words that stand behind one blank, or that begin with blanks of their own."""
        found = {}
        for group in grouped(words, MERGED):
            spelt, extra = [], []
            for word in group:
                word = word if word[:1] == BLANK else BLANK + word
                blanks = len(word) - len(word.lstrip(BLANK))
                whole = max(0, blanks // self.run - 1) if self.run else 0
                spelt.append(word[whole * self.run :])
                extra.append(whole)
            found.update(zip(group, (self._merge(spelt) + extra).tolist()))
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        words, sizes = [], []
        for text in texts:
            if not text:
                some = []
            elif text[0] == " " or "  " in text or BLANK in text:
                some = self.words.findall(BLANK + text.replace(" ", BLANK))
            else:
                some = text.split(" ")
            words += some
            sizes.append(len(some))
        new = set(words) - self.known.keys()
        if self.held > REMEMBERED:
            self.known, self.held, new = {}, 0, set(words)
        self.known |= self._learn(new)
        self.held += sum(map(len, new))
        counts = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        total = np.append(0, np.cumsum(counts))
        ends = np.cumsum(sizes, dtype=np.int64)
        return total[ends] - total[ends - sizes]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: str | Column, model: str) -> Column:
    """Number of tokens of each text under the model file, which every machine must have.

    No begin, end or other special tokens are added, and their names inside a text are
    ordinary text.  Null and empty texts have none.
    """

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter, found = _counter(model), []
        for group in grouped((t.as_py() or "" for t in texts), CHARACTERS):
            found.append(counter.count(group))
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64), pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
