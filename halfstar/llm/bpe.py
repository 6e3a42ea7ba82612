"""Byte-level BPE encoding and decoding of whole texts.

Byte-level BPE writes every byte of a text as one printable character and merges
these characters into tokens, so any text can be encoded and given back exactly.
Tokens never cross a space that is followed by a printable character, nor the end of
a clause in Chinese or Japanese, so the encoder cuts a text there and keeps the result
for each short piece: frequent words are encoded once per worker and then looked up.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.tables import map_batches
from halfstar.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
KEPT_PIECES = 700_000  # encoded pieces a worker remembers before it starts anew
KEPT_LENGTH = 32       # characters in a piece worth remembering

# A space before a character that no definition of white space includes, or a full-width
# mark before a kana or an ideograph.
_CUT = re.compile("(?= [!-~À-ɏ])|(?<=[、。，！？：；」』）])(?=[ぁ-ゖァ-ヺ一-龥])")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte, mapped back to the byte.

    Printable characters of Latin-1 stand for themselves; all other bytes, in
    order, take the characters from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """An encoder and decoder for one vocabulary, given as tokenizer JSON."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        to_byte = byte_characters()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self._bytes = {i: t.encode() if t in special else bytes(to_byte[c] for c in t)
                       for t, i in vocabulary.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [_CUT.split(text) for text in texts]
        new = list(set().union(*pieces) - self._known.keys())
        if len(self._known) + len(new) > KEPT_PIECES:
            self._known.clear()
            new = list(set().union(*pieces))
        for piece, coded in zip(new, self._tokenizer.encode_batch_fast(
                new, add_special_tokens=False)):
            self._known[piece] = np.array(coded.ids, dtype="<u4").tobytes()
        ids = [b"".join(map(self._known.__getitem__, p)) for p in pieces]
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self._known[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode_parts(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Decode token ids that arrive in parts.

        A character whose bytes are split between two parts is given with the second;
        bytes that never complete a character become a replacement character.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            yield decoder.decode(self.decode(part))
        yield decoder.decode(b"", final=True)

    def offsets(self, ids: bytes) -> np.ndarray:
        """For each token, the first and the end character that it touches.

        Tokens that share the bytes of one character all include that character.
        """
        tokens = [self._bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        end = np.cumsum([len(t) for t in tokens], dtype=np.int64)
        character = np.cumsum((data & 0xC0) != 0x80)  # of each byte, counted from 1
        first = character[end - [len(t) for t in tokens]] - 1 if tokens else end
        return np.stack([first, character[end - 1] if tokens else end], axis=1)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer definition, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)) as file:
        return file.read()


_loaded: dict[int, ByteBpe] = {}


def encode_documents(documents: DataFrame, definition: str, with_offsets: bool = False) -> DataFrame:
    """Encode the text of every document and decode the ids again.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers), decoded
    (binary: the bytes that the ids stand for) and, if asked for, offsets (first
    and end character of each token). A null text counts as empty and has no tokens.
    Repeated rows give repeated results; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    schema = "doc_id long, ids binary, decoded binary"
    if with_offsets:
        schema += ", offsets array<struct<first: int, end: int>>"

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = ByteBpe(shared.value)
        bpe = _loaded[key]
        for begin, texts in slices(batch["text"]):
            ids = bpe.encode([t.decode() for t in texts])
            columns = [batch["doc_id"].slice(begin, len(texts)), pa.array(ids, pa.binary()),
                       pa.array(map(bpe.decode, ids), pa.binary())]
            names = ["doc_id", "ids", "decoded"]
            if with_offsets:
                columns.append(pa.array(
                    [[{"first": a, "end": b} for a, b in bpe.offsets(i).tolist()] for i in ids],
                    pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))))
                names.append("offsets")
            yield pa.RecordBatch.from_arrays(columns, names)

    return map_batches(documents.select("doc_id", "text"), work, schema)
