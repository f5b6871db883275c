"""Token ids of text columns.

Texts repeat their words, so a task encodes each word once and looks up the rest. This
gives the ids of whole texts for tokenizers that never join characters across white space
and that lower-case their input, as the word-level BPE files do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.words import LOWER, Words, slices, text_bytes
from shelfscope.session import ship_package

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000
SLICE_BYTES = 1 << 20
#: Letters below this code point (Latin, Greek, Cyrillic) are letters to every tokenizer.
_PLAIN_END = 0x530

_SPACE, _LETTER, _SIGN, _DIGIT, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.int8)
_KIND[[9, 10, 13, 32]] = _SPACE
for _low, _high, _kind in ((33, 47, _SIGN), (48, 57, _DIGIT), (58, 64, _SIGN), (65, 90, _LETTER), (91, 96, _SIGN), (97, 122, _LETTER), (123, 126, _SIGN)):
    _KIND[_low : _high + 1] = _kind
_KIND[ord("'")] = _OTHER


def cut_words(texts: pa.Array) -> Words:
    """Stretches of text that a word-level tokenizer encodes independently.

    White space always parts them. So do changes between ASCII letters, digits and signs,
    except at apostrophes, and except in texts that may spell out special tokens.
    """
    raw, at = text_bytes(texts)
    kind = np.concatenate([[_SPACE], _KIND[raw], [_SPACE]]).astype(np.int8)
    edge = (kind[1:] == _SPACE) != (kind[:-1] == _SPACE)
    special = b"<|" in raw.tobytes()
    if not special:
        plain = (kind != _SPACE) & (kind != _OTHER)
        edge |= plain[1:] & plain[:-1] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
    at_edge = np.flatnonzero(edge)
    begins = kind[at_edge + 1] != _SPACE
    return Words(raw if special else LOWER[raw], at, at_edge[begins], at_edge[np.flatnonzero(begins) + 1] if len(at_edge) else at_edge)


class Encoder:
    """Token ids by word, remembered between calls."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letter = {c: byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, _PLAIN_END)) if c.isalpha()}
        self._forget()

    def _ids(self, word: str) -> list[int]:
        """The ids of one word; lower-case letters alone need only the model's merges."""
        if word.isalpha() and word.islower() and (word.isascii() or (max(word) < chr(_PLAIN_END) and is_normalized("NFC", word) and word == word.lower())):
            plain = word if word.isascii() else "".join([self.letter.get(c, c) for c in word])
            return [t.id for t in self.model.tokenize(plain)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys, self.at, self.size, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) > REMEMBERED:
            self._forget()
        found = list(map(self._ids, words))
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = (np.insert(a, place, b) for a, b in ((self.keys, keys), (self.at, at), (self.size, size)))

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end_id`` after each text, and where each text's ids begin."""
        keys, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(place, len(self.keys) - 1)] != keys
        if new.any():
            self._learn(keys[new], words.strings(first[new]))
            if not np.isin(keys, self.keys, assume_unique=True).all():  # it has just started afresh
                self._learn(keys[~new], words.strings(first[~new]))
            place = np.searchsorted(self.keys, keys)
        at, size = self.at[place][which], self.size[place][which]
        ends = np.zeros(len(size), np.int64)  # end ids that precede each word
        ends += words.text
        start = np.cumsum(size) - size + ends
        texts = len(words.text_at) - 1
        total = int(size.sum()) + texts
        out = np.full(total, end_id, np.uint32)
        run = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(start, size) + run] = self.ids[np.repeat(at, size) + run]
        before = np.concatenate([[0], np.cumsum(size)])[words.first] + np.arange(texts + 1)
        return out, before


def _pieces(column: str, tokenizer_json, longest: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        for batch in batches:
            for part in slices(batch, column, SLICE_BYTES):
                ids, at = encoder.encode(cut_words(part.column(column)), end_id)
                total = np.diff(at)
                count = -(-total // longest)
                text = np.repeat(np.arange(len(total)), count)
                start = (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * longest
                length = np.minimum(longest, total[text] - start)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(4)
                out = {n: part.column(i).take(pa.array(text)) for i, n in enumerate(part.schema.names) if n != column}
                out |= {"start": pa.array(start), "length": pa.array(length), "text_tokens": pa.array(total[text])}
                out["ids"] = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def token_pieces(docs: DataFrame, tokenizer: str, longest: int, end_id: int, text: str = "text") -> DataFrame:
    """Each text's token ids, ended by ``end_id``, in pieces of at most ``longest`` ids.

    Returns the other columns of ``docs`` with, for each piece, ``start`` and ``length`` in
    ids, ``text_tokens`` (ids of the whole text) and ``ids`` (binary, little-endian unsigned
    32-bit numbers); columns of those names are replaced. ``tokenizer`` is a file of the
    ``tokenizers`` library, read here and sent to the tasks. A null or empty text has only
    the end id.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("start", "length", "text_tokens", "ids")
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "start bigint, length bigint, text_tokens bigint, ids binary"])
    return docs.mapInArrow(_pieces(text, tokenizer_json, longest, end_id), schema)
