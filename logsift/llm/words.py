"""Words of many texts as flat arrays, so that features are hashed without a loop per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Odd multipliers for hashing modulo 2 ** 64.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Bytes of words: ASCII letters, the apostrophe, and all of non-ASCII characters.
LETTER = np.array([chr(b).isalpha() or b == 39 or b >= 128 for b in range(256)])


@dataclass
class Words:
    """``data`` holds the lower-cased UTF-8 texts with everything between words blanked;
    word ``i`` is ``data[start[i]:stop[i]]`` of text ``text[i]``.  Texts begin at
    ``first`` (one more entry than texts), counted in words."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    first: np.ndarray


def split_words(texts: list[str]) -> Words:
    parts = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b"    " + b"    ".join(parts) + b"    ", np.uint8)
    letters = LETTER[raw]
    data = np.where(letters, raw, np.uint8(32))
    edge = np.diff(letters.astype(np.int8))
    start, stop = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    ends = np.cumsum([len(p) + 4 for p in parts])
    text = np.searchsorted(ends, start - 4, side="right")
    return Words(data, start, stop, text, np.searchsorted(text, np.arange(len(parts) + 1)))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes and their places."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.stop - words.start
    powers = np.cumprod(np.full(int(length.max()) + 1, STEP))
    total = np.cumsum(length)
    place = np.arange(total[-1]) - np.repeat(total - length, length)
    values = words.data[np.repeat(words.start, length) + place].astype(np.uint64) * powers[place]
    return spread(np.add.reduceat(values, total - length))


def spread(values: np.ndarray) -> np.ndarray:
    """Mixes 64-bit values so that their top bits depend on all bits."""
    values = (values ^ values >> np.uint64(32)) * MIX
    return (values ^ values >> np.uint64(29)) * STEP


def grouped(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """Texts in order, in groups of about ``most`` characters; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
