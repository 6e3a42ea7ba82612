"""Removal of repeated passages: every run of words that also starts earlier.

All suffixes of all texts, cut at the window length, would form one suffix tree whose
nodes at that depth with several leaves are the repeats. The tree is built in parts.
Equal windows hold the same least short run of words, their prefix, so the windows are
split into groups by it; neighbouring windows mostly share it and travel as one entry
with the eight bytes of each window's code. Prefixes have variable lengths: windows are
counted per prefix first, and where very many share one, as around a frequent passage,
they take a longer run and at last all their words. So a group fits in a task's memory. Its
subtree is read off the sorted suffixes: equal neighbours hang from one deep node, and
all but its earliest leaf are repeats. A slice of texts resolves its own repeats before
anything is shuffled, so a passage in a third of all documents reaches its group once
per slice and not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import Words, gram_codes, mix, per_text, slices, split_words

WINDOW = 20           # words in a passage
PREFIXES = (8, 14)    # words in the run that decides the group; the longer one where the first is crowded
GROUP_BYTES = 8_000_000  # text per group

_ENTRY = np.dtype([("prefix", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("key", "<i4"), ("n", "<u2")])


def _least(code: np.ndarray, n: int) -> np.ndarray:
    """The least of each n consecutive codes."""
    width, least = 1, code
    while 2 * width <= n:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(code) - n + 1], least[n - width:])


def _planes(values: np.ndarray, width: int) -> bytes:
    """The values' low bytes, all first bytes first: equal high bytes compress well."""
    return values.reshape(-1, 1).view(np.uint8)[:, :width].T.tobytes()


def _unplaned(data: bytes, dtype: np.dtype, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, np.dtype(dtype).itemsize), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view(dtype).ravel()


def _pack(entries: np.ndarray, checks: np.ndarray) -> bytes:
    head = np.uint32(len(entries)).tobytes()
    return head + b"".join(_planes(np.ascontiguousarray(entries[f]), entries[f].itemsize)
                           for f in _ENTRY.names) + _planes(checks, 8)


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, at = int(np.frombuffer(data[:4], "<u4")[0]), 4
    entries = np.zeros(n, dtype=_ENTRY)
    for field in _ENTRY.names:
        width = _ENTRY[field].itemsize
        entries[field] = _unplaned(data[at:at + n * width], _ENTRY[field], width)
        at += n * width
    return entries, _unplaned(data[at:], np.dtype("<u8"), 8)


def _by_document(doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """One row per document with the starts of its repeated windows."""
    order = np.lexsort((start, key, doc))
    doc, key, start = doc[order], key[order], start[order]
    new = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(key) != 0))) if len(doc) else order
    parts = np.split(start.astype("<u4"), new[1:]) if len(doc) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(np.abs(doc[new]) % 9973, pa.int32()), pa.nulls(len(new), pa.binary()), pa.array(doc[new]),
         pa.array(key[new], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], _COLUMNS)


_COLUMNS = ["part", "suffixes", "doc_id", "key", "starts"]
_SCHEMA = "part int, suffixes binary, doc_id long, key int, starts binary"


def _later(doc: np.ndarray, key: np.ndarray, start: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Indexes of the suffixes below a node that another one below it precedes.

    Rows with the same id and text are one document: the same place in both is no repeat.
    """
    order = np.lexsort((start, key, doc, node))
    first = np.append(True, np.diff(node[order]) != 0) if len(order) else order
    lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
    same = (doc[order] == doc[lead]) & (key[order] == key[lead]) & (start[order] == start[lead])
    return order[~same]


def _repeated(code: np.ndarray) -> np.ndarray:
    """Indexes of the codes that occur more than once."""
    order = np.argsort(code)
    same = np.diff(code[order]) == 0
    return order[np.append(same, False) | np.append(False, same)] if len(order) else order


def _prefix(words: Words, start: np.ndarray, length: int) -> np.ndarray:
    """The least run of length words in each window."""
    return _least(gram_codes(words.code, length), WINDOW - length + 1)[start]


def crowded_prefixes(documents: DataFrame, size: int) -> np.ndarray:
    """All prefixes with over a sixth of a group's windows, and some with half as many.

    size is the bytes of all texts. A slice of texts reports only what holds more than its
    share of the windows that crowd a prefix, so little is sent, while what stays unsaid
    adds up to less than that number. The result takes 16 bytes for each MB of text at most.
    """
    crowd = GROUP_BYTES // 80  # windows; a word takes some six bytes

    def count(batch: pa.RecordBatch):
        for _, texts in slices(batch["text"]):
            words = split_words(texts)
            start, _ = words.runs(WINDOW)
            for length in PREFIXES if len(start) else ():
                found, n = np.unique(_prefix(words, start, length), return_counts=True)
                many = n >= crowd * sum(map(len, texts)) / size
                yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many])], ["prefix", "n"])

    counts = map_batches(documents.select("text"), count, "prefix long, n long").groupBy("prefix").agg(
        F.sum("n").alias("n"))
    return counts.filter(F.col("n") > crowd).toPandas()["prefix"].to_numpy(np.int64).view(np.uint64)


def choose_prefixes(words: Words, start: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """The shortest prefix of each window that isn't crowded, or the code of all its words."""
    chosen = mix(gram_codes(words.code, WINDOW)[start])  # mixed, as a node's code is made of prefix and window
    for length in reversed(PREFIXES):
        prefix = _prefix(words, start, length)
        free = ~np.isin(prefix, crowded)
        chosen[free] = prefix[free]
    return chosen


def repeated_windows(documents: DataFrame, size: int) -> DataFrame:
    """Windows that start earlier elsewhere: doc_id, key and starts (word positions).

    documents needs doc_id, key (telling apart rows with the same id) and text; size is the
    bytes of all texts.
    """
    groups = size // GROUP_BYTES + 1
    crowded = documents.sparkSession.sparkContext.broadcast(crowded_prefixes(documents, size))

    def suffixes(batch: pa.RecordBatch):
        ids, keys = (np.asarray(batch[c].fill_null(0) if c == "key" else batch[c]) for c in ("doc_id", "key"))
        for begin, texts in slices(batch["text"]):
            words = split_words(texts)
            start, code = words.runs(WINDOW)
            if not len(start):
                continue
            text = words.text[start]
            doc, key = ids[begin + text], keys[begin + text]
            place = start - words.first[text]
            twice = _repeated(code)
            later = twice[_later(doc[twice], key[twice], place[twice], code[twice])]
            yield _by_document(doc[later], key[later], place[later])

            prefix = choose_prefixes(words, start, crowded.value)
            left = np.ones(len(start), dtype=bool)
            left[later] = False
            left = np.flatnonzero(left)
            if not len(left):
                continue
            prefix, place, doc, key, text = prefix[left], place[left], doc[left], key[left], text[left]
            new = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(place) != 1)
                                           | (np.diff(text) != 0)))
            entries = np.zeros(len(new), dtype=_ENTRY)
            for field, value in (("prefix", prefix), ("doc", doc), ("start", place), ("key", key)):
                entries[field] = value[new]
            entries["n"] = np.diff(new, append=len(left))
            part = (mix(entries["prefix"]) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            checks = code[left]
            size = entries["n"][order].astype(np.int64)
            at = np.repeat(new[order] - np.cumsum(size) + size, size) + np.arange(size.sum())
            checks, entries, part = checks[at], entries[order], part[order]
            cut = np.flatnonzero(np.append(True, np.diff(part) != 0))
            ends = np.cumsum(size)
            packed = [_pack(entries[a:b], checks[(ends[a - 1] if a else 0):ends[b - 1]])
                      for a, b in zip(cut, np.append(cut[1:], len(part)))]
            empty = pa.nulls(len(cut))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cut]), pa.array(packed, pa.binary()), empty.cast(pa.int64()),
                 empty.cast(pa.int32()), empty.cast(pa.binary())], _COLUMNS)

    def subtree(table: pa.Table) -> pa.Table:
        done = table.filter(pa.compute.is_valid(table["starts"])).select(_COLUMNS[2:])
        parts = [_unpack(x.as_py()) for x in table["suffixes"] if x.is_valid]
        if not parts:
            return done
        entries = np.concatenate([e for e, _ in parts])
        n = entries["n"].astype(np.int64)
        of = np.repeat(np.arange(len(n)), n)
        node = mix(entries["prefix"])[of] ^ mix(np.concatenate([c for _, c in parts]))
        twice = _repeated(node)
        of, node = of[twice], node[twice]
        place = entries["start"][of] + (twice - (np.cumsum(n) - n)[of])
        doc, key = entries["doc"][of], entries["key"][of]
        later = _later(doc, key, place, node)
        found = pa.Table.from_batches([_by_document(doc[later], key[later], place[later])])
        return pa.concat_tables([done, found.select(_COLUMNS[2:]).cast(done.schema)])

    return map_batches(documents, suffixes, _SCHEMA).groupBy("part").applyInArrow(
        subtree, "doc_id long, key int, starts binary")


def _kept_bytes(words: Words, gone: np.ndarray) -> np.ndarray:
    """Which bytes stay when words are cut and the white space of the rest is left as it is.

    Of the white space before and after a cut passage the part with more line feeds stays.
    """
    before = np.append(False, gone[:-1] & (np.diff(words.text) == 0))
    after = np.append(gone[1:] & (np.diff(words.text) == 0), False)
    i, j = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
    left = np.maximum(np.append(0, words.end)[i], words.begin[words.text[i]])
    right = np.minimum(np.append(words.start, len(words.data))[j + 1], words.begin[words.text[j] + 1] - 1)
    lines = np.append(0, np.cumsum(words.data == 10))
    later = lines[right] - lines[words.end[j]] > lines[words.start[i]] - lines[left]
    cut = np.zeros(len(words.data) + 1, dtype=np.int8)
    cut[np.where(later, left, words.start[i])] += 1
    cut[np.where(later, words.end[j], right)] -= 1
    return np.cumsum(cut, dtype=np.int8)[:-1] == 0


def remove_repeats(documents: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Cut every word covered by a window of WINDOW words that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start; windows
    are judged on the input, not on what is left. Returns doc_id, text (the kept words,
    joined by one space, or with keep_spaces by the white space between them), n_words
    and n_removed, and all other columns of documents under their names. A null text counts as empty. Rows without a doc_id are one
    document 0's rows; rows that share a doc_id are told apart by their text, and exact
    repeated rows are one document, each with the same result.
    """
    rest = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select(F.struct("doc_id", *rest).alias("row"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                            F.hash("text").alias("key"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    starts = repeated_windows(rows.select("doc_id", "key", "text"), int(size))
    starts = starts.groupBy("doc_id", "key").agg(F.collect_list("starts").alias("starts"))

    def cut(batch: pa.RecordBatch):
        for begin, texts in slices(batch["text"]):
            words = split_words(texts)
            edge = np.zeros(len(words.code) + WINDOW + 1, dtype=np.int64)
            for i, found in enumerate(batch["starts"].slice(begin, len(texts)).to_pylist()):
                if found:
                    at = words.first[i] + np.frombuffer(b"".join(found), "<u4").astype(np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + WINDOW, -1)
            gone = np.cumsum(edge)[:len(words.code)] > 0
            if keep_spaces:
                data, keep = words.data, _kept_bytes(words, gone)
            else:
                data = words.data.copy()
                data[words.end] = 32  # what follows a word becomes the space after it
                keep = np.zeros(len(data) + 2, dtype=np.int8)
                keep[words.start[~gone]] += 1
                keep[words.end[~gone] + 1] -= 1
                keep = np.cumsum(keep, dtype=np.int8)[:len(data)] > 0
            size = per_text(keep, words.begin)
            kept, ends = data[keep].tobytes(), np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(begin, len(texts)),
                 pa.array([kept[a:max(a, b - 1)] for a, b in zip((ends - size).tolist(), ends.tolist())],
                          pa.binary()).cast(pa.string()),
                 pa.array(words.counts()), pa.array(per_text(gone, words.first))],
                ["row", "text", "n_words", "n_removed"])

    joined = rows.join(starts, ["doc_id", "key"], "left").select("row", "text", "starts")
    row_type = joined.schema["row"].dataType.simpleString()
    done = map_batches(joined, cut, f"row {row_type}, text string, n_words long, n_removed long")
    return done.select("row.doc_id", "text", "n_words", "n_removed", *(
        F.col("row").getField(c).alias(c) for c in rest if c not in ("n_words", "n_removed")))
