"""Benchmark decontamination: find benchmark passages in documents.

A passage is a window of consecutive benchmark words. All windows are searched for at once
by Wu-Manber matching: a table of shifts, indexed by the last bytes before a position,
tells how far the search may jump; where the shift is zero, a hash of those bytes selects
the windows that may end there, and comparing the bytes confirms them. Many stretches of
text are searched side by side as numpy lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, written
from shelfscope.llm.words import Words, find_words, mix, slices
from shelfscope.session import ship_package

WINDOW = 10
#: Benchmark text that one search holds in memory; a larger benchmark is searched for in parts.
PART_BYTES = 8 << 20
_LANE = 2048
_SPACE = 32


class Matcher:
    """Wu-Manber tables for byte strings of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.size = np.array([len(p) for p in patterns])
        self.shortest = int(self.size.min())
        self.block = min(8, self.shortest)
        flat = np.frombuffer(b"".join(patterns) + b" " * 8, np.uint8)
        self.flat, self.at = flat, np.concatenate([[0], np.cumsum(self.size)])[:-1]
        bits = max(12, min(20, int(np.log2(len(patterns) * self.shortest + 1)) + 3))
        self.down = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.shortest - self.block + 1, np.int32)
        for back in range(self.shortest - self.block, -1, -1):
            self.shift[self._slot(self._blocks(flat, self.at + self.shortest - 1 - back))] = back
        ends = self._slot(self._blocks(flat, self.at + self.shortest - 1))
        self.order = np.argsort(ends, kind="stable")
        self.bucket = np.searchsorted(ends[self.order], np.arange((1 << bits) + 1))

    def _blocks(self, data: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The last ``block`` bytes up to and with each position, as one number."""
        out = np.zeros(len(end), np.uint64)
        for j in range(self.block):
            out |= data[end - j].astype(np.uint64) << np.uint64(8 * j)
        return out

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (mix(blocks) >> self.down).astype(np.int64)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (position, pattern) at which a pattern starts in ``data``."""
        at = np.arange(self.shortest - 1, len(data), _LANE)
        stop = np.minimum(at + _LANE, len(data))
        found = []
        while len(at):
            slot = self._slot(self._blocks(data, at))
            jump = self.shift[slot]
            hit = jump == 0
            if hit.any():
                found.append((at[hit], slot[hit]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        end, slot = (np.concatenate(x) for x in zip(*found, strict=True))
        count = self.bucket[slot + 1] - self.bucket[slot]
        begins = np.cumsum(count) - count
        pattern = self.order[np.repeat(self.bucket[slot] - begins, count) + np.arange(count.sum())]
        start = np.repeat(end, count) - self.shortest + 1
        fits = start + self.size[pattern] <= len(data)
        start, pattern = start[fits], pattern[fits]
        for j in range(int(self.size.max())):  # compare byte by byte while any candidate is left undecided
            open_ = self.size[pattern] > j
            if not open_.any():
                break
            same = ~open_ | (data[np.minimum(start + j, len(data) - 1)] == self.flat[np.minimum(self.at[pattern] + j, len(self.flat) - 1)])
            start, pattern = start[same], pattern[same]
        return start, pattern


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space before each and a newline after each text; where each word starts."""
    size = words.end - words.start
    newline = np.zeros(len(size), np.int64)
    np.add.at(newline, words.first[1:-1][words.first[1:-1] < len(size)], 1)
    start = np.cumsum(size + 1 + newline) - size
    out = np.full(int(start[-1] + size[-1]) + 2 if len(size) else 2, _SPACE, np.uint8)
    breaks = start[newline > 0] - 2
    out[breaks] = 10
    out[-1] = 10
    source = np.repeat(words.start - start, size) + (where := np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum()))
    out[where] = words.data[source]
    return out, start


def benchmark_windows(items: list[tuple[str | None, str | None]], width: int = WINDOW) -> dict[bytes, set[str]]:
    """Each window's words joined by spaces, with the ids of the items that hold it."""
    out: dict[bytes, set[str]] = {}
    words = find_words(pa.array([text for _, text in items], pa.string()))
    for i, (item, _) in enumerate(items):
        run = [words.word(k) for k in range(words.first[i], words.first[i + 1])]
        for k in range(max(1, len(run) - width + 1) if run else 0):
            ids = out.setdefault(b" ".join(run[k : k + width]), set())
            if item is not None:
                ids.add(item)
    return out


def _matchers(windows: dict[bytes, set[str]]) -> list[tuple[Matcher, list[set[str]]]]:
    """Short and long windows apart, since the shortest one bounds how far a search jumps."""
    out = []
    for low, high in ((1, 8), (8, 24), (24, 1 << 60)):
        chosen = sorted(w for w in windows if low <= len(w) < high)
        if chosen:
            out.append((Matcher(chosen), [windows[w] for w in chosen]))
    return out


def _scan(column: str, windows, width: int):
    """A function over Arrow batches that adds the found spans and items to those found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = _matchers(windows.value)
        for batch in batches:
            for part in slices(batch, column):
                words = find_words(part.column(column))
                data, word_at = spaced(words)
                spans: list[list[tuple[int, int]]] = [[] for _ in range(part.num_rows)]
                items: list[set[str]] = [set() for _ in range(part.num_rows)]
                for matcher, owners in matchers:
                    start, pattern = matcher.find(data)
                    if not len(start):
                        continue
                    end = start + matcher.size[pattern]
                    whole = (((start == 0) | (data[np.maximum(start, 1) - 1] == _SPACE)) & np.isin(data[end], (_SPACE, 10)))
                    start, end, pattern = start[whole], end[whole], pattern[whole]
                    first, last = np.searchsorted(word_at, start), np.searchsorted(word_at, end)
                    for a, b, p in zip(first.tolist(), last.tolist(), pattern.tolist(), strict=True):
                        i = int(words.text[a])
                        base = int(words.first[i])
                        spans[i].append((a - base, b - base))
                        items[i] |= owners[p]
                before = zip(part.column("spans").to_pylist(), part.column("items").to_pylist(), strict=True)
                merged = [(union([*((s["start"], s["end"]) for s in old), *new]), sorted({*known, *ids})) for (old, known), new, ids in zip(before, spans, items, strict=True)]
                out = {n: part.column(i) for i, n in enumerate(part.schema.names)}
                out["n_words"] = pa.array(np.diff(words.first), pa.int64())
                out["spans"] = pa.array([[{"start": a, "end": b} for a, b in m[0]] for m in merged], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                out["items"] = pa.array([m[1] for m in merged], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans sorted, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    part, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        if part and size + len(text or "") > PART_BYTES:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text or "")
    yield part


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, and the word ``spans`` and benchmark ``items`` found in each text.

    Columns of those names are replaced. A null or empty text has no words; an item of
    fewer than ``width`` words is searched for whole; one without words never occurs; an
    item without an id marks words but names no item. The benchmark is read in parts of
    bounded size, and each part is searched for in all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
        "items": F.expr("cast(array() as array<string>)"),
    })
    for k, part in enumerate(_parts(benchmark)):
        out = written(out, "passages") if k else out
        windows = spark.sparkContext.broadcast(benchmark_windows(part, width))
        out = out.mapInArrow(_scan(text, windows, width), out.schema)
    return out


def benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document stands in benchmark passages, and in which items."""
    found = find_passages(read(spark, path, "documents").select("doc_id", "text"), read(spark, path, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
