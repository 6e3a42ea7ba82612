"""Benchmark items that occur in documents, found by similarity hashes of windows.

Windows slide over every text, and each gets a 64-bit similarity hash: bit k is set if
most of the window's words have it set in their codes. An item is indexed with the
hashes of its own windows, which are short enough to fit between the edits that a copy
can have. Two hashes that differ in at
most seven bits agree, up to one bit, in one of four blocks of 16 bits, so looking up
the blocks finds every indexed hash within that radius. A weighted similarity of
five-word shingles between the whole item and its place in the text then decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import LETTERS_ONLY, gram_codes, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 7
ITEMS_AT_ONCE = 5_000  # items in one index; a larger benchmark takes several passes

# Window lengths with the step between windows. A window and the step fit in the longest
# run of words that a copy shares with the item, so one window is the same in both.
_WINDOWS = [(n, 1) for n in range(5, 11)] + [
    (n, 4) for n in (12, 14, 17, 20, 24, 29, 35, 42, 50, 60, 72, 86, 103, 124)]
_BIT_LANES = np.array([sum(((b >> k) & 1) << (8 * k) for k in range(8)) for b in range(256)], dtype=np.uint64)


def unbroken_words(size: np.ndarray) -> np.ndarray:
    """The least length of the longest run of words that an item shares with a copy.

    Of an item's n shingles an edit within it breaks five or more and puts four or more
    others in their place, so a similarity of 0.8 allows n / 41 edits. These and words
    missing at the ends leave 0.8 n shingles and 3.2 for each edit.
    """
    n = np.maximum(size - SHINGLE + 1, 0)
    edits = n // 41
    return -(-(8 * n + 32 * edits) // (10 * (edits + 1))) + SHINGLE - 1


class WindowHasher:
    """Similarity hashes of windows over a sequence of word codes."""

    def __init__(self, code: np.ndarray):
        # Running counts of each of the 64 bits, eight to a number: the difference of two
        # counts holds each bit's count in the window, which is below 128, in its own byte.
        self._counts = []
        for k in range(8):
            lanes = _BIT_LANES[(code >> np.uint64(8 * k)) & np.uint64(255)]
            self._counts.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(lanes)]))

    def hashes(self, start: np.ndarray, length: int) -> np.ndarray:
        most = np.uint64((127 - length // 2) * 0x0101010101010101)
        out = np.zeros(len(start), dtype=np.uint64)
        for k, count in enumerate(self._counts):
            bits = ((count[start + length] - count[start] + most) >> np.uint64(7)) & np.uint64(0x0101010101010101)
            out |= ((bits * np.uint64(0x0102040810204080)) >> np.uint64(56)) << np.uint64(8 * k)
        return out


class HashIndex:
    """Finds all indexed hashes within RADIUS of given ones."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        near = np.array([0, *(1 << k for k in range(16))], dtype=np.uint64)
        self._blocks = []
        for k in range(4):
            value = (((hashes >> np.uint64(16 * k)) & np.uint64(0xFFFF))[:, None] ^ near).ravel()
            order = np.argsort(value, kind="stable")
            begin = np.searchsorted(value[order], np.arange(65537, dtype=np.uint64))
            self._blocks.append((begin, order // len(near)))

    def search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an index into hashes and an index of a near indexed hash."""
        found = []
        for k, (begin, owner) in enumerate(self._blocks):
            value = ((hashes >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)
            at = np.flatnonzero(begin[value + 1] > begin[value])
            first, n = begin[value[at]], begin[value[at] + 1] - begin[value[at]]
            query = np.repeat(at, n)
            hit = owner[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = np.bitwise_count(hashes[query] ^ self._hashes[hit]) <= RADIUS
            found.append(query[near] * len(self._hashes) + hit[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self._hashes), pairs % len(self._hashes)


class ItemIndex:
    """A block of benchmark items, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [i for i, _ in items]
        words = split_words([(t or "").encode() for _, t in items], LETTERS_ONLY)
        self.size = words.counts()
        start, code = words.runs(SHINGLE)
        self._shingles = np.split(code, np.searchsorted(words.text[start], np.arange(1, len(items))))
        every, holders = np.unique(np.concatenate([np.unique(s) for s in self._shingles]), return_counts=True)
        self._known, self._weight = every, 1 / holders  # what many items share says less
        hasher = WindowHasher(words.code)
        self._windows = []
        shared = unbroken_words(self.size)
        for k, (length, step) in enumerate(_WINDOWS):
            longer = sum(_WINDOWS[k + 1]) - 1 if k + 1 < len(_WINDOWS) else np.inf
            own = np.flatnonzero((shared >= length + step - 1) & (shared < longer))
            if len(own):
                n = self.size[own] - length + 1
                item = np.repeat(own, n)
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                self._windows.append((length, step, item, offset, HashIndex(
                    hasher.hashes(words.first[item] + offset, length))))

    def _weights(self, code: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._known, code), len(self._known) - 1)
        return np.where(self._known[at] == code, self._weight[at], 1.0)

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted similarity of an item's shingles and those of a passage."""
        own, n_own = np.unique(self._shingles[item], return_counts=True)
        other, n_other = np.unique(shingles, return_counts=True)
        _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
        both = (self._weights(own[i]) * np.minimum(n_own[i], n_other[j])).sum()
        return float(both / ((self._weights(own) * n_own).sum() + (self._weights(other) * n_other).sum() - both))

    def find(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and item found in it: the best similarity and its first word."""
        words = split_words(texts, LETTERS_ONLY)
        hasher, shingles = WindowHasher(words.code), gram_codes(words.code, SHINGLE)
        places = []
        for length, step, item, offset, index in self._windows:
            start = np.arange(0, len(words.code) - length + 1, step)
            start = start[words.text[start] == words.text[start + length - 1]]
            at, hit = index.search(hasher.hashes(start, length))
            places.append(np.stack([start[at], start[at] - offset[hit], item[hit]], axis=1))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if not places:
            return best
        places = np.concatenate(places)
        text = words.text[places[:, 0]]
        begin = np.maximum(places[:, 1], words.first[text])
        end = np.minimum(places[:, 1] + self.size[places[:, 2]], words.first[text + 1])
        for t, a, b, i in np.unique(np.stack([text, begin, end, places[:, 2]], axis=1), axis=0).tolist():
            likeness = self.similarity(i, shingles[a:max(a, b - SHINGLE + 1)])
            if likeness >= SIMILARITY and likeness > best.get((t, i), (0,))[0]:
                best[t, i] = likeness, a - int(words.first[t])
        return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, similarity and first_word.

    One row for each document row and item found in its text, with the best place.
    Letters and digits count, case (A-Z) and ASCII punctuation don't. Null texts count
    as empty. An item of fewer than five words is too short to tell a leak and is never
    found. Items with the same id count as separate texts, and one without an id is
    reported with a null item_id; repeated rows give repeated results. An empty benchmark gives an empty result.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, similarity double, first_word long"

    def search(items: list[tuple[int | None, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex(items))  # ITEMS_AT_ONCE items

        def work(batch: pa.RecordBatch):
            ids = batch["doc_id"].to_pylist()
            for begin, texts in slices(batch["text"]):
                found = shared.value.find(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[begin + t] for t, _ in found], pa.int64()),
                    pa.array([shared.value.ids[i] for _, i in found], pa.int64()),
                    pa.array([s for s, _ in found.values()], pa.float64()),
                    pa.array([w for _, w in found.values()], pa.int64())],
                    ["doc_id", "item_id", "similarity", "first_word"])

        return map_batches(documents.select("doc_id", "text"), work, schema)

    items = benchmark.filter("length(text) > 0").select("item_id", "text")
    found = [search([tuple(r) for r in part]) for part in batched(items.toLocalIterator(), ITEMS_AT_ONCE)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; a null doc_id's row is kept."""
    leaking = find_leaks(documents, benchmark).select(F.col("doc_id").alias("leaking")).distinct()
    return documents.join(leaking, documents.doc_id == leaking.leaking, "left_anti")
