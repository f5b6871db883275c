"""Words and shingles of text columns, found with numpy over whole Arrow buffers.

Inside a task, texts arrive as Arrow batches. The helpers here cut a batch into slices of
a few megabytes, so memory stays flat whatever the batch holds, and find the words of a
slice by array operations instead of a loop over texts. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes with A-Z lowered.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and every byte of a non-ASCII character make words.
ALNUM = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
#: Everything but ASCII white space makes words.
VISIBLE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later slices."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        known = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` is ``data[text_at[i]:text_at[i + 1] - 1]``.

    A newline follows every text in ``data``, so no word crosses from one text to the next.
    """

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word; one more entry closes the last text."""
        return np.searchsorted(self.start, self.text_at)

    @cached_property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_at) - 1), np.diff(self.first))

    @cached_property
    def hash(self) -> np.ndarray:
        """64-bit hash of each word's bytes."""
        return self.span_hash(self.start, self.end)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)  # changed in place: it is eight times as large as the texts
        terms = sums[1:]
        terms += self.data
        terms += np.uint64(1)
        terms *= _powers_of("up", _PRIME, len(self.data))
        np.cumsum(terms, out=terms)
        return sums

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes from start to end, the same wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _powers_of("down", _INVERSE, len(self.data) + 1)[start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def strings(self, which: np.ndarray) -> list[str]:
        """The chosen words."""
        size = self.end[which] - self.start[which]
        at = np.concatenate([[0], np.cumsum(size)])
        chars = self.data[np.arange(at[-1]) + np.repeat(self.start[which] - at[:-1], size)]
        return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(at), pa.py_buffer(chars)]).to_pylist()


def text_bytes(texts: pa.Array, ending: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each with an ending, and where each one starts."""
    wide = pa.large_binary()
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(wide), b""), pa.scalar(ending, wide), pa.scalar(b"", wide))
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def find_words(texts: pa.Array, letters: np.ndarray = ALNUM, lower: bool = True) -> Words:
    """Maximal runs of ``letters`` in each text, with A-Z lowered first on request."""
    raw, at = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = letters[raw]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return Words(LOWER[raw] if lower else raw, at, turns[::2], turns[1::2])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``limit`` bytes of text, or one longer row."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, n in enumerate(size.tolist()):
        if i > begin and total + n > limit:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += n + 1
    if begin < batch.num_rows:
        yield batch.slice(begin)


def shingle_weights(n: int) -> np.ndarray:
    """Odd factors that make a sum of word hashes depend on their order."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _PRIME) | np.uint64(1)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each unit's runs of ``n`` words, and where each unit's runs begin.

    ``first`` delimits the units as ``Words.first`` does. A unit of fewer words, but not
    none, is one shingle.
    """
    weight, size = shingle_weights(n), np.diff(first)
    count = np.where(size >= n, size - n + 1, (size > 0).astype(size.dtype))
    begins = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first[:-1] - begins[:-1], count) + np.arange(begins[-1])
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(n):
        out += padded[at + j] * weight[j]
    for u in np.flatnonzero((size > 0) & (size < n)):
        few = hashes[first[u] : first[u + 1]]
        out[begins[u]] = (few * weight[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
    return mix(out), begins
