"""Periodic runs: stretches where a text repeats the same words over and over.

A run has a smallest period of q words, goes on for at least three periods and 24 words, and
can't be extended either way. Periods come from two sources:

- Periods of up to 8 words are found by comparing the words with themselves that much further on.
- Longer ones come from string synchronising sets. At each scale, powers of two, a hash picks
  positions by the words around them alone, at least one in every stretch of that many words. So a
  run of a longer period holds a picked position whose next one with the same context stands exactly
  one period on, and such pairs propose the period. Positions deep inside a run of a short period
  are left out: no run of a longer period needs them.

Each proposed period is then tried on its whole text word by word, which gives the exact runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import VISIBLE, Words, find_words, mix, slices
from shelfscope.session import ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
#: Periods up to this are compared directly.
SHORT = 8
_BASE = 0x9E3779B97F4A7C15

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where unbroken stretches of at least ``least`` true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= least
    return begin[long], end[long]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values; the width is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _synchronised(ids: np.ndarray, scale: int) -> np.ndarray:
    """Positions that hold the smallest hash of the ``scale`` words from them on, among ``scale`` neighbours."""
    gram = mix(_window_hash(ids, scale))
    if len(gram) < scale:
        return np.empty(0, np.int64)
    least = _sliding(gram, scale, np.minimum)
    pad = np.zeros(scale - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), scale, np.maximum) == gram)


def _window_hash(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring ids, built from windows of 1, 2, 4 and so on."""
    count = len(ids) - n + 1
    power, window, size = _BASE, ids, 1
    total, covered = np.zeros(count, np.uint64), 0
    while size <= n:
        if n & size:
            total = total * np.uint64(power) + window[covered : covered + count]
            covered += size
        if size * 2 <= n:
            window = window[:-size] * np.uint64(power) + window[size:]
        power, size = power * power % (1 << 64), size * 2
    return total


def _proposals(ids: np.ndarray, longest: int, short_end: np.ndarray) -> np.ndarray:
    """(position, period) pairs with a period over 8 that a run at that position may have."""
    found, scale = [np.empty((0, 2), np.int64)], SHORT // 2
    while MIN_PERIODS * (2 * scale + 1) <= longest:
        picked = _synchronised(ids, scale)
        for context in (3 * scale, 4 * scale):
            at = picked[picked + context <= len(ids)]
            at = at[short_end[at] < at + context + SHORT]
            key = _window_hash(ids, context)[at]
            order = np.lexsort((at, key))
            at, key = at[order], key[order]
            period = np.diff(at)
            near = (key[1:] == key[:-1]) & (period > 2 * scale) & (period <= 4 * scale)
            found.append(np.stack([at[:-1][near], period[near]], axis=1))
        scale *= 2
    return np.concatenate(found)


def find_runs(words: Words) -> np.ndarray:
    """All runs of the texts, one row each: text, first word, length, period; by text, start and period."""
    first = words.first
    # An id of its own after each text keeps every repetition inside one text.
    ids = np.insert(words.hash, first[1:], mix(np.arange(1, len(first), dtype=np.uint64) * np.uint64(_BASE)))
    begins = first + np.arange(len(first))
    sizes = np.diff(begins) - 1
    found = []
    short_end = np.zeros(len(ids) + 1, np.int64)
    for q in range(1, SHORT + 1):
        begin, end = _stretches(ids[q:] == ids[:-q], MIN_WORDS - q)
        found.append(np.stack([begin, end + q, np.full(len(begin), q)], axis=1))
        np.maximum.at(short_end, begin, end + q)
    short_end = np.maximum.accumulate(short_end)

    long = np.flatnonzero(sizes >= MIN_PERIODS * (SHORT + 1))
    keep = np.zeros(len(ids) + 1, np.int64)
    np.add.at(keep, begins[long], 1)
    np.add.at(keep, begins[long + 1], -1)
    kept = np.flatnonzero(np.cumsum(keep[:-1]))
    if len(kept):
        moved = kept - np.arange(len(kept))
        pairs = _proposals(ids[kept], int(sizes[long].max()), np.maximum(short_end[kept] - moved, 0))
        pairs[:, 0] = np.searchsorted(begins, kept[pairs[:, 0]], side="right") - 1
        for text, q in np.unique(pairs, axis=0):
            own = ids[begins[text] : begins[text + 1] - 1]
            begin, end = _stretches(own[q:] == own[:-q], (MIN_PERIODS - 1) * q)
            found.append(np.stack([begin, end + q, np.full(len(begin), q)], axis=1) + [begins[text], begins[text], 0])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has every multiple of its smallest period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.stack([text, runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words without those that a run repeats, joined by one space."""
    start = words.first[runs[:, 0]] + runs[:, 1]
    turns = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(turns, start + runs[:, 3], 1)
    np.add.at(turns, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(turns[:-1]) == 0)
    size = words.end[kept] - words.start[kept] + 1
    at = np.concatenate([[0], np.cumsum(size)])
    chars = words.data[np.arange(at[-1]) + np.repeat(words.start[kept] - at[:-1], size)]
    chars[at[1:] - 1] = 32
    # Texts end before the space that follows their last word.
    bounds = at[np.searchsorted(kept, words.first)]
    filled = np.diff(bounds) > 0
    ends = bounds[1:][filled] - 1
    chars = np.delete(chars, ends)
    removed = np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds - removed), pa.py_buffer(chars)])


def _found(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                words = find_words(part.column(column), VISIBLE, lower=False)
                runs = find_runs(words)
                at = pa.array(np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)), pa.int32())
                entries = pa.StructArray.from_arrays([pa.array(runs[:, i], pa.int64()) for i in (1, 2, 3)], names=["start", "length", "period"])
                new = {
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "runs": pa.ListArray.from_arrays(at, entries),
                    "collapsed": _collapsed(words, runs).cast(pa.string()),
                }
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], names=[*part.schema.names, *new])

    return run


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, their periodic ``runs``, and ``collapsed``: the text saying each run once.

    A word of a run goes if it stands after the run's first period. Runs are ordered by start, then
    period; words count from 0. Columns of these names are replaced. A null text counts as empty: no words,
    no runs, an empty ``collapsed``. Rows are taken one by one, so repeated rows get the same result.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "runs": F.expr(f"cast(null as {RUNS})"), "collapsed": F.lit("")}).schema
    return docs.mapInArrow(_found(text), schema)


def highest_exponent(runs):
    """Column: the run with the greatest length per period; the earliest, then the shortest period, of equal ones."""

    def compare(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        rank = lambda x, y: F.when(x < y, -1).when(x > y, 1)
        return F.coalesce(rank(right, left), rank(a["start"], b["start"]), rank(a["period"], b["period"]), F.lit(0))

    return F.get(F.array_sort(runs, compare), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document: its number of runs, the one of highest exponent, and digests of the runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    top = F.col("top")
    return collapse_runs(docs.select("doc_id", "text")).withColumn("top", highest_exponent(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
