"""Likelihood of texts under a subword unigram model, over all segmentations.

A word can be cut into pieces of the vocabulary in many ways. Its probability is the
sum over all of them, found by one forward pass over the word's bytes in log space.
A word that the training texts hold is a piece of its own, too: it has one more way,
whose weight is its count. Pieces never cross white space, so a text's probability is the
product over its words and an end mark, and each distinct word needs only one pass
however often it occurs.
Words are worked on together by length, as columns of bytes; very long ones one by one,
in time and memory that grow with their length only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import _BYTE_CODE, _STEP, LOWER, Words, slices, split_words
from halfstar.session import new_run_dir, stage

VOCABULARY = "piece_bpe_32k.model"
SHARED_WORDS = 300_000  # most frequent words, sent to every task; the rest is joined
PASSES = 1              # re-estimations of the piece weights
SMOOTHING = 0.1         # added to every count
LONG_WORD = 250         # bytes from which a word is worked on alone
DISCOUNT = 0.75         # taken off each known word's count, for words spelled in pieces
LN2, LN10 = log(2), log(10)
_LONG_STEP = 50_000     # bytes of a long word whose pieces are held at a time


def read_pieces(folder: str | None = None, name: str = VOCABULARY) -> list[bytes]:
    """The pieces of a vocabulary, likeliest first, and all single bytes.

    The folder defaults to TOKENIZER_DIR. A leading space marks the start of a word.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = [i for i in range(model.vocab_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: -model.get_score(i))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return list(dict.fromkeys(pieces + [bytes([b]) for b in range(256)]))


class PieceModel:
    """Log probabilities of all pieces.

    A word ends where the next piece starts with a space, so the probabilities of all
    words add up to one.
    """

    def __init__(self, pieces: list[bytes], weight: np.ndarray):
        self.pieces, self.longest = pieces, max(map(len, pieces))
        self.log = np.log(weight / weight.sum())
        code = np.array([self._code(p) for p in pieces], dtype=np.uint64)
        self._order = np.argsort(code)
        self._sorted = code[self._order]
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self._sorted >> np.uint64(44)] = True

    @staticmethod
    def _code(piece: bytes) -> int:
        code = np.zeros(1, dtype=np.uint64)
        for byte in piece:
            code = code * _STEP + _BYTE_CODE[byte]
        return int(code[0])

    def _edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces in equally long words (rows of bytes): begin, end, rows, piece; by end."""
        rows, length = words.shape
        values = _BYTE_CODE[words.T]
        open_codes: list[np.ndarray] = []  # of the ranges that end here, by their begin
        for end in range(1, length + 1):
            open_codes = [c * _STEP + values[end - 1] for c in open_codes]
            open_codes.append(values[end - 1].copy())
            del open_codes[:-self.longest]
            for k, code in enumerate(open_codes):
                hit = np.flatnonzero(self._maybe[code >> np.uint64(44)])
                code = code[hit]
                at = np.minimum(np.searchsorted(self._sorted, code), len(self._sorted) - 1)
                found = self._sorted[at] == code
                if found.any():
                    yield end - len(open_codes) + k, end, hit[found], self._order[at[found]]

    def _long_edges(self, word: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces in one word that end after first and up to last: begin, end, piece; by end."""
        low = max(0, first + 1 - self.longest)
        values = _BYTE_CODE[word[low:last]]
        code, found = np.zeros(len(values), dtype=np.uint64), []
        for size in range(1, min(self.longest, len(values)) + 1):
            code = code[:len(values) - size + 1] * _STEP + values[size - 1:]
            begin = np.flatnonzero(self._maybe[code >> np.uint64(44)])
            begin = begin[begin + low + size > first]
            at = np.minimum(np.searchsorted(self._sorted, code[begin]), len(self._sorted) - 1)
            hit = self._sorted[at] == code[begin]
            begin = begin[hit] + low
            found.append((begin, begin + size, self._order[at[hit]]))
        begin, end, piece = map(np.concatenate, zip(*found))
        order = np.argsort(end, kind="stable")
        return begin[order], end[order], piece[order]

    def _long_paths(self, word: np.ndarray, forward: bool = True) -> np.ndarray:
        """Log of the summed probability of all ways from the word's begin to each place, or from there to its end."""
        paths = np.full(len(word) + 1, -np.inf)
        paths[0 if forward else -1] = 0
        firsts = range(0, len(word), _LONG_STEP)
        for first in firsts if forward else reversed(firsts):
            last = min(first + _LONG_STEP, len(word))
            begin, end, piece = self._long_edges(word, first, last)
            low = int(begin.min())
            near = paths[low:last + 1].tolist()  # plain numbers are faster one at a time
            edges = zip((begin - low).tolist(), (end - low).tolist(), self.log[piece].tolist())
            for a, b, price in edges if forward else reversed([*edges]):
                x, to = (near[a] + price, b) if forward else (near[b] + price, a)
                y = near[to]
                near[to] = x + log1p(exp(y - x)) if x > y else y + log1p(exp(x - y)) if y > x else x + LN2
            paths[low:last + 1] = near
        return paths

    def long_log_probability(self, word: np.ndarray) -> float:
        """log_probability of one word, given as bytes."""
        return float(self._long_paths(word)[-1])

    def long_expected_uses(self, word: np.ndarray) -> np.ndarray:
        """expected_uses of one word, given as bytes."""
        forward, backward = self._long_paths(word), self._long_paths(word, forward=False)
        uses = np.zeros(len(self.pieces))
        for first in range(0, len(word), _LONG_STEP):
            begin, end, piece = self._long_edges(word, first, min(first + _LONG_STEP, len(word)))
            uses += np.bincount(piece, np.exp(forward[begin] + self.log[piece] + backward[end] - forward[-1]),
                                minlength=len(uses))
        return uses

    def log_probability(self, words: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word."""
        if words.shape[1] > LONG_WORD:
            return np.array([self.long_log_probability(word) for word in words])
        forward = np.full((words.shape[1] + 1, words.shape[0]), -np.inf)
        forward[0] = 0
        for begin, end, row, piece in self._edges(words):
            forward[end, row] = np.logaddexp(forward[end, row], forward[begin, row] + self.log[piece])
        return forward[-1]

    def expected_uses(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        if words.shape[1] > LONG_WORD:
            return sum(n * self.long_expected_uses(word) for word, n in zip(words, times))
        forward = np.full((words.shape[1] + 1, words.shape[0]), -np.inf)
        backward = forward.copy()
        forward[0] = backward[-1] = 0
        edges = list(self._edges(words))
        for begin, end, row, piece in edges:
            forward[end, row] = np.logaddexp(forward[end, row], forward[begin, row] + self.log[piece])
        uses = np.zeros(len(self.pieces))
        for begin, end, row, piece in reversed(edges):
            path = self.log[piece] + backward[end, row]
            backward[begin, row] = np.logaddexp(backward[begin, row], path)
            uses += np.bincount(piece, times[row] * np.exp(forward[begin, row] + path - forward[-1, row]),
                                minlength=len(uses))
        return uses


def _by_length(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long words: their indexes, and their bytes after a space."""
    size = end - start
    order = np.argsort(size, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
        length = int(size[group[0]])
        step = max(1, most // (length + 1) ** 2)
        for part in (group[i:i + step] for i in range(0, len(group), step)):
            columns = data[start[part][:, None] + np.arange(length)]
            yield part, np.pad(columns, ((0, 0), (1, 0)), constant_values=32)


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of one occurrence of each distinct word, and the distinct word of each word."""
    _, one, which = np.unique(words.code, return_index=True, return_inverse=True)
    return one, which


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences of each word (A-Z lowered) in all texts: word (binary) and n."""
    def work(batch: pa.RecordBatch):
        for _, texts in slices(batch["text"]):
            words = split_words(texts, LOWER)
            one, which = _distinct(words)
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([data[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist())],
                          pa.binary()), pa.array(np.bincount(which, minlength=len(one)))], ["word", "n"])

    return map_batches(documents.select("text"), work, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _of_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = column.to_pylist()
    end = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.frombuffer(b"".join(words), dtype=np.uint8), end - [len(w) for w in words], end


def fit_pieces(counts: DataFrame, pieces: list[bytes]) -> PieceModel:
    """Weigh the pieces by their expected uses in the counted words.

    Pieces spell words that are not known, so every word counts once, like a new one.
    The vocabulary's own order gives the first weights, falling with the rank.
    """
    model = PieceModel(pieces, 1.0 / np.arange(50, 50 + len(pieces)))
    for _ in range(PASSES):
        shared = counts.sparkSession.sparkContext.broadcast(model)  # one vocabulary

        def work(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            data, start, end = _of_column(batch["word"])
            times = np.ones(len(start))
            uses = sum((shared.value.expected_uses(w, times[part])
                        for part, w in _by_length(data, start, end)), np.zeros(len(pieces)))
            used = np.flatnonzero(uses)
            return pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        rows = map_batches(counts, work, "piece long, uses double").groupBy("piece").agg(
            F.sum("uses").alias("uses")).toPandas()
        weight = np.full(len(pieces), SMOOTHING)
        weight[rows["piece"].to_numpy(int)] += rows["uses"].to_numpy(float)
        model = PieceModel(pieces, weight)
    return model


def _price(model: PieceModel, words: Words, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Log probability of the chosen words."""
    start, end = words.start[chosen], words.end[chosen]
    price = np.zeros(len(start))
    for rows, columns in _by_length(words.data, start, end):
        price[rows] = model.log_probability(columns)
    return price


def _frequent_from(counts: DataFrame) -> int:
    """The least count for which at most SHARED_WORDS words are as frequent."""
    total, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += row["count"]
        if total > SHARED_WORDS:
            return row["n"] + 1
        least = row["n"]
    return least or 1


def score_documents(documents: DataFrame, training: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Score the text of every document with what the training documents teach.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word frequencies) and
    score (log10 probability over all segmentations). A null text counts as empty and
    consists of its end only. Repeated rows give repeated results. Without training
    documents all tokens are unknown.

    Word counts live in a table in the shared folder. The most frequent words, a
    bounded number, are looked up in the task; the others are joined.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "word-counts")
    counts = stage(count_words(training), f"{folder}/counts")
    texts = training.count()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n + texts + 2 * SMOOTHING
    spelled = float(np.log((DISCOUNT * v + SMOOTHING) / total))  # that a token is put together from pieces
    ends = float(np.log((texts + SMOOTHING) / total))
    n, v = n + texts, v + (texts > 0)  # the end is a token too
    unseen = np.log10(SMOOTHING) - np.log10(n + SMOOTHING * (v + 1))
    fitted = spark.sparkContext.broadcast(fit_pieces(counts, pieces))

    def price_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The price of each known word, and what it gains by being known."""
        words = split_words(batch["word"].to_pylist())
        pieces = spelled + _price(fitted.value, words)
        price = np.logaddexp(pieces, np.log((np.asarray(batch["n"]) - DISCOUNT) / total))
        return pa.RecordBatch.from_arrays(
            [pa.array(words.code.view(np.int64)), batch["n"], pa.array(price), pa.array(price - pieces)],
            ["code", "n", "price", "gain"])

    least = _frequent_from(counts)
    priced = "code long, n long, price double, gain double"
    others = map_batches(counts.filter(F.col("n") < least), price_words, priced).select(
        "code", "n", F.col("gain").alias("word_gain"))
    frequent = map_batches(counts.filter(F.col("n") >= least), price_words, priced).drop(
        "gain").toPandas().sort_values("code")
    shared = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("code", "n", "price")))

    def work(batch: pa.RecordBatch):
        model, (known, times, prices) = fitted.value, shared.value
        for begin, part in slices(batch["text"]):
            words = split_words(part, LOWER)
            one, which = _distinct(words)
            code = words.code[one].view(np.int64)
            at = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
            seen = known[at] == code if len(known) else np.zeros(len(code), dtype=bool)
            base = np.where(seen, np.log10((times[at] if len(times) else 0) + SMOOTHING)
                            - np.log10(SMOOTHING), 0.0)
            piece = prices[at] if len(known) else np.zeros(len(one))
            piece[~seen] = spelled + _price(model, words, one[~seen])
            summed = lambda value: np.bincount(words.text, value, minlength=len(part))
            rest = ~seen[which]
            cut = np.concatenate([[0], np.cumsum(np.bincount(words.text[rest], minlength=len(part)))])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(begin, len(part)),
                pa.array([os.urandom(16) for _ in part], pa.binary()), pa.array(words.counts() + 1),
                pa.array(summed(seen[which]).astype(np.int64)), pa.array(summed(base[which])),
                pa.array((summed(piece[which]) + ends) / LN10),
                pa.ListArray.from_arrays(pa.array(cut, pa.int32()),
                                         pa.array(words.code[rest].view(np.int64)))],
                ["doc_id", "row", "n_tokens", "known", "gain", "score", "rare"])

    scored = stage(map_batches(documents.select("doc_id", "text"), work, """doc_id long, row binary,
        n_tokens long, known long, gain double, score double, rare array<long>"""), f"{folder}/scored")
    rare = (scored.select("row", F.explode("rare").alias("code")).join(others, "code")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(
                F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING))).alias("more_gain"),
                F.sum("word_gain").alias("known_gain")))
    end = float(np.log10(texts + SMOOTHING) - np.log10(SMOOTHING))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more", zero) + int(texts > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * float(unseen) + F.col("gain") + F.coalesce("more_gain", zero) + end)
        .alias("base_score"), (F.col("score") + F.coalesce("known_gain", zero) / LN10).alias("score"))
