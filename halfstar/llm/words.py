"""Vectorized word handling for batches of texts inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, which is the same in UTF-8 bytes as in code points.
The functions work on one concatenated byte buffer for a whole slice of texts, so
the cost per word is a few numpy operations and never a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000  # text held as arrays at a time; one longer text stands alone

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = np.random.default_rng(2011).integers(0, 2**64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Byte map that lowers A-Z; with punctuation too, ASCII marks become spaces.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS_ONLY = LOWER.copy()
LETTERS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = 32


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection, so distinct codes stay distinct)."""
    x = codes ^ (codes >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP, dtype=np.uint64))


_PLACE = _powers(4096)


@dataclass
class Words:
    """The words of a slice of texts, in text order.

    data: the texts' UTF-8 bytes, one after another, a line feed after each.
    begin: for each text, the offset of its first byte in data; one entry more.
    start, end: byte range of each word in data.
    text: the index of the text that each word belongs to.
    first: for each text, the index of its first word; one entry more.
    code: a 64-bit code of each word's bytes.
    """

    data: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of n words within one text: index of its first word, its code."""
        code = gram_codes(self.code, n)
        start = np.flatnonzero(self.text[:len(code)] == self.text[n - 1:n - 1 + len(code)])
        return start, code[start]


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Split a string column into runs of at most SLICE_BYTES; null counts as empty.

    Yields the row number of the run's first text and the texts as UTF-8.
    """
    begin, size, run = 0, 0, []
    for i, value in enumerate(texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        if run and size + len(text) > SLICE_BYTES:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield begin, run


def split_words(texts: list[bytes], bytemap: np.ndarray | None = None) -> Words:
    """Find and code the words of all texts at once, after an optional byte map."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if bytemap is not None:
        data = bytemap[data]
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[0::2], edge[1::2]
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(start, begin)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, begin, start, end, text, first,
                 _range_codes(data[inside], end - start))


def _range_codes(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Code consecutive ranges of data by a polynomial over the bytes of each."""
    global _PLACE
    if not len(length):
        return np.zeros(0, dtype=np.uint64)
    if length.max() > len(_PLACE):
        _PLACE = _powers(2 * int(length.max()))
    start = np.cumsum(length) - length
    place = np.arange(len(data), dtype=np.int32) - np.repeat(start.astype(np.int32), length)
    return mix(np.add.reduceat(_BYTE_CODE[data] * _PLACE[place], start))


def gram_codes(code: np.ndarray, n: int) -> np.ndarray:
    """Code every run of n consecutive entries: entry i covers i to i + n - 1.

    Runs of twice the length are built from two halves, so the cost grows with the
    logarithm of n.
    """
    size = len(code) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done = np.zeros(size, dtype=np.uint64), 0
    block, width, power = code, 1, np.array([_STEP])
    while True:
        if n & width:
            total = total * power + block[done:done + size]
            done += width
        if done == n:
            return mix(total)
        block = block[:-width] * power + block[width:]
        power, width = power * power, 2 * width


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum values over each text, whose entries run from first[i] to first[i + 1]."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
