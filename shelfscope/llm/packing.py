"""Packing token pieces into sequences of one length with little padding.

This is the cutting-stock problem: choose patterns, that is, sets of piece lengths that fit
one sequence, and how often to use each. Column generation solves its linear program over
the histogram of lengths: a knapsack finds the pattern that most improves the plan, until
none does. Rounding down leaves a few pieces, which further knapsacks pack. The plan's size
depends on the sequence length alone, so the driver makes it from the histogram; pieces,
ranked within their length, then look up their places in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, written
from shelfscope.llm.tokens import token_pieces
from shelfscope.session import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Classes of piece lengths in the linear program; lengths are rounded up to them.
CLASSES = 512
#: The linear program ends within this share of the fewest sequences possible.
GAP = 0.0005


def best_pattern(value: np.ndarray, room: int, left: np.ndarray | None = None) -> np.ndarray:
    """How many pieces of each size 1..room fit in ``room`` at the greatest total value.

    ``left`` bounds the number of pieces of each size; without it, it is unbounded.
    """
    counts = np.zeros(room + 1, np.int64)
    if left is None:
        best, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
        for r in range(1, room + 1):
            options = best[r - 1 :: -1] + value[1 : r + 1]
            k = int(options.argmax())
            best[r], taken[r] = options[k], k + 1
        while room > 0:
            counts[taken[room]] += 1
            room -= taken[room]
        return counts
    for size in np.flatnonzero(left)[::-1]:  # largest first, as many as fit
        counts[size] = min(left[size], room // size)
        room -= counts[size] * size
    return counts


def solve_patterns(demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and their uses that hold ``demand[s]`` pieces of each size s in 1..room."""
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    fit = room // sizes
    basis = [np.where(sizes == s, n, 0) for s, n in zip(sizes, fit, strict=True)]
    inverse, uses = np.diag(1.0 / fit), demand[sizes] / fit
    value, least = np.zeros(room + 1), float(demand @ np.arange(room + 1)) / room
    while uses.sum() > (1 + GAP) * least:
        price = inverse.sum(axis=0)
        value[:] = 0
        value[sizes] = np.maximum(price, 0)
        column = np.where(price > 0, best_pattern(value, room)[sizes], 0)
        worth = float(price @ column)
        if worth <= 1 + GAP:  # no plan can use fewer than uses.sum() / worth sequences
            break
        enters = inverse @ column
        ratio = np.where(enters > 1e-9, uses / np.where(enters > 1e-9, enters, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses = np.maximum(uses - step * enters, 0)
        uses[leaves] = step
        row = inverse[leaves] / enters[leaves]
        inverse -= np.outer(enters, row)
        inverse[leaves] = row
        basis[leaves] = column
    plan, left = [], demand.copy()
    for pattern, times in zip(basis, np.floor(uses + 1e-9).astype(np.int64), strict=True):
        full = np.zeros(room + 1, np.int64)
        full[sizes] = pattern
        used = full > 0
        times = min(int(times), int((left[used] // full[used]).min()))
        if times:
            plan.append((full, times))
            left -= full * times
    while left.any():
        full = best_pattern(np.arange(room + 1.0), room, left)
        times = int((left[full > 0] // full[full > 0]).min())
        plan.append((full, times))
        left -= full * times
    return plan


@dataclass
class Slots:
    """For one size: the first rank that each pattern takes, pieces a sequence, first sequence and place in it."""

    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    place: np.ndarray


def plan_slots(demand: np.ndarray, room: int) -> dict[int, Slots]:
    """Where the pieces of each size go, by their rank within the size."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks, sequence = np.zeros(room + 1, np.int64), 0
    for pattern, times in solve_patterns(demand, room):
        place = 0
        for size in np.flatnonzero(pattern).tolist():
            rows.setdefault(size, []).append((int(ranks[size]), int(pattern[size]), sequence, place))
            place += int(pattern[size])
        ranks += pattern * times
        sequence += times
    return {size: Slots(*np.array(r, np.int64).T) for size, r in rows.items()}


def _numbered(length: str, unit: int):
    """Add each piece's size class, the task that saw it and its rank there within the class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            size = -(-batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64) // unit)
            order = np.argsort(size, kind="stable")
            ranked = size[order]
            rank = np.empty(len(size), np.int64)
            rank[order] = np.arange(len(size)) - np.searchsorted(ranked, ranked)
            seen = np.pad(seen, (0, max(0, int(size.max(initial=0)) + 1 - len(seen))))
            rank += seen[size]
            seen += np.bincount(size, minlength=len(seen))
            out = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            out |= {"_size": pa.array(size), "_task": pa.array(np.full(len(size), task)), "_rank": pa.array(rank)}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def _placed(slots: dict[int, Slots]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("_size", "_rank"))
            sequence, place = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for s in np.unique(size).tolist():
                own, at = np.flatnonzero(size == s), slots[s]
                k = np.searchsorted(at.rank, rank[own], side="right") - 1
                turn, copy = np.divmod(rank[own] - at.rank[k], at.each[k])
                sequence[own], place[own] = at.sequence[k] + turn, at.place[k] + copy
            out = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            out |= {"sequence_id": pa.array(sequence), "_place": pa.array(place)}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes to and its ``offset`` there.

    Columns of those names are replaced. ``length`` must lie between 1 and ``room``. In a
    sequence, pieces follow one another without gaps from offset 0. Equal rows are packed
    one by one; no pieces give no sequences.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    unit = -(-room // CLASSES)
    typed = lambda df, *names: df.withColumns({n: F.lit(None).cast("bigint") for n in names}).schema
    seen = written(pieces.mapInArrow(_numbered(length, unit), typed(pieces, "_size", "_task", "_rank")), "pieces")
    by_task = seen.groupBy("_size", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("_size", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    demand = np.zeros(room // unit + 1 + (room % unit > 0), np.int64)
    for size, n in by_task.groupBy("_size").agg(F.sum("_n")).collect():  # one row for each size class
        demand[size] = n
    slots = plan_slots(demand, len(demand) - 1)
    ranked = seen.join(first, ["_size", "_task"]).withColumn("_rank", F.col("_rank") + F.col("_first")).drop("_first")
    placed = ranked.mapInArrow(_placed(slots), typed(ranked, "sequence_id", "_place"))
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum(length).over(earlier), F.lit(0))).drop("_size", "_task", "_rank", "_place")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of each of ``docs`` (doc_id, text) lie in training sequences, with a checksum of the ids.

    ``tokenizer`` is by default the word-level BPE file in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer, SEQUENCE_TOKENS, END_ID)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("text_tokens").alias("doc_tokens"))
    summed = written(summed, "token-pieces")  # so that no task keeps a second Python process beside the tokenizer's
    return pack(summed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return pack_documents(read(spark, path, "documents"))
