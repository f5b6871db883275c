"""Cheapest repair of damaged conversations, so that their turns alternate as chat training needs.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits are a shortest path through four states, one for each kind of
last turn. Backward costs are found in parallel, after the rank-convergence method: a conversation is
cut into chunks, and each chunk but the last starts from a made-up cost vector. Costs that follow
from two vectors soon differ by a constant only, which changes no decision. So each chunk is run
again from the costs of the chunk behind it until they agree up to a constant with those assumed,
nearly always after one pass. The edits are then traced forwards along these costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import written
from shelfscope.operators.sequence import large_key_cuts, ordered_scan
from shelfscope.session import ship_package

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
CHUNK_TURNS = 4096
#: Rows of a conversation above which one task doesn't number them alone.
LARGE = 1_000_000
KEYS = ["_none", "_conv"]

# States: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's.
NEXT = np.array([2, 2, 3, 2])
KEPT = {"s": [1, -1, -1, -1], "u": [2, 2, -1, 2], "a": [-1, -1, 3, -1]}
#: By code: state after keeping a turn, -1 where it may not stand. Codes: role + 4 * truncated + 8 * doomed; 16 is padding.
STAY = np.full((17, 4), -1)
for _code in range(8):
    STAY[_code] = KEPT.get("sua "[_code % 4], [-1] * 4)
_FAR = 1 << 20
END = (0, 4, 2, 0)


def _before(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs before a turn of each row, given those after it; turns may be put in first."""
    rows = np.arange(len(codes))[:, None]
    cut = np.where(codes < 8, (codes >> 2) * TRUNCATED, _FAR)[:, None]
    stay = STAY[codes]
    keep = np.where(stay >= 0, after[rows, stay] + cut, _FAR)
    cost = np.minimum(np.minimum(after + DELETE, keep), after[:, NEXT] + REROLE + cut)
    for _ in range(2):
        cost = np.minimum(cost, cost[:, NEXT] + INSERT)
    return np.where(codes[:, None] == 16, after, cost)


def _blocks(pdf: pd.DataFrame, cells: int = 1 << 20) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Chunks of like length with their codes as one table, padded in front."""
    pdf = pdf.sort_values("n")
    at = 0
    while at < len(pdf):
        longest = max(8, 2 * int(pdf["n"].iat[at]))
        stop = min(int(np.searchsorted(pdf["n"], longest, side="right")), at + max(1, cells // longest))
        part = pdf.iloc[at:stop]
        table = np.full((len(part), int(part["n"].iat[-1])), 16)
        for row, codes in zip(table, part["codes"], strict=True):
            row[len(row) - len(codes) :] = np.frombuffer(codes, np.uint8)
        yield part, table
        at = stop


def _parallel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - a.min(axis=1)[:, None]) == (b - b.min(axis=1)[:, None])).all(axis=1)


def _backward(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs before each chunk from those assumed behind it."""
    for pdf in frames:
        for part, table in _blocks(pdf):
            costs = np.stack(part["behind"].to_numpy()).astype(np.int64)
            for i in reversed(range(table.shape[1])):
                costs = _before(table[:, i], costs)
            yield part.assign(costs=list(costs - costs.min(axis=1)[:, None]))


def _fixed_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run chunks again from the costs found behind them, only as far as these still matter."""
    for pdf in frames:
        for part, table in _blocks(pdf):
            old, new = (np.stack(part[c].to_numpy()).astype(np.int64) for c in ("behind", "found"))
            out, open_ = np.stack(part["costs"].to_numpy()).astype(np.int64), np.arange(len(part))
            for i in reversed(range(table.shape[1])):
                open_ = open_[~_parallel(old[open_], new[open_])]
                if not len(open_):
                    break
                old[open_], new[open_] = _before(table[open_, i], old[open_]), _before(table[open_, i], new[open_])
            out[open_] = new[open_] - new[open_].min(axis=1)[:, None]
            yield part.assign(behind=part["found"], costs=list(out)).drop(columns="found")


def _trace(table: np.ndarray, behind: np.ndarray, state: np.ndarray, last: np.ndarray) -> tuple[list[list[str]], list[list[int]], np.ndarray, np.ndarray]:
    """The least of the cheapest edits of each chunk from ``state`` on.

    Returns the edits, the state after each, the state behind the chunk and the price. Edits compare as text, so
    at each step the first letter that keeps the cost wins.
    """
    costs = np.empty((table.shape[1] + 1, *behind.shape), np.int64)
    costs[-1] = behind
    for i in reversed(range(table.shape[1])):
        costs[i] = _before(table[:, i], costs[i + 1])
    edits, states = [[] for _ in table], [[] for _ in table]
    state, price = state.copy(), np.zeros(len(table), np.int64)

    def note(rows: np.ndarray, letter: str) -> None:
        price[rows] += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
        for r in rows.tolist():
            edits[r].append(letter)
            states[r].append(int(state[r]))

    for i in range(table.shape[1]):
        left = np.flatnonzero(table[:, i] != 16)
        while len(left):
            now, code = state[left], table[left, i]
            cost, after = costs[i][left, now], costs[i + 1][left]
            rows = np.arange(len(left))
            cut = np.where(code < 8, (code >> 2) * TRUNCATED, _FAR)
            stay = STAY[code, now]
            gone = after[rows, now] + DELETE == cost
            put = ~gone & (costs[i][left, NEXT[now]] + INSERT == cost)
            kept = ~gone & ~put & (stay >= 0) & (after[rows, stay] + cut == cost)
            changed = ~gone & ~put & ~kept
            state[left[put | changed]] = NEXT[now[put | changed]]
            state[left[kept]] = stay[kept]
            price[left[kept | changed]] += cut[kept | changed]
            for which, letter in ((gone, "D"), (put, "I"), (kept, "K"), (changed, "R")):
                note(left[which], letter)
            left = left[put]
    while True:
        unfinished = np.flatnonzero(last & ((state == 1) | (state == 2)))
        if not len(unfinished):
            return edits, states, state, price
        state[unfinished] = NEXT[state[unfinished]]
        note(unfinished, "I")


def _exits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state behind each chunk for every state before it."""
    for pdf in frames:
        for part, table in _blocks(pdf):
            behind = np.stack(part["behind"].to_numpy()).astype(np.int64)
            last = part["last"].to_numpy(bool)
            ways = [_trace(table, behind, np.full(len(part), s), last)[2] for s in range(4)]
            yield part[[*KEYS, "chunk"]].assign(exits=list(np.stack(ways, axis=1)))


def _edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        for part, table in _blocks(pdf):
            behind = np.stack(part["behind"].to_numpy()).astype(np.int64)
            edits, states, _, price = _trace(table, behind, part["entry"].to_numpy(np.int64), part["last"].to_numpy(bool))
            yield part[[*KEYS, "chunk"]].assign(edits=["".join(e) for e in edits], states=states, price=price)


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` numbered from 1 in each conversation, with the first fault of each: blank, duplicate or truncated.

    Turns follow by ``turn``, those without a number first. Different rows of one number follow in a fixed
    order of no meaning. A null text or role reads as one space.
    """
    visible = r"[^\x20\x09-\x0D]"
    x = turns.select(
        F.col("conv_id").isNull().alias("_none"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"),
        "conv_id",
        "turn",
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    place = F.coalesce(F.col("turn").cast("decimal(38,0)"), F.lit(str(-(2**63) - 1)).cast("decimal(38,0)")) * F.lit(2**32)
    x = x.withColumns({"_at": (place + F.hash("role", "text") + F.lit(2**31)).cast("decimal(38,0)"), "one": F.lit(1), "initial": F.substring("role", 1, 1)})
    cuts = large_key_cuts(x, KEYS, "_at", LARGE)
    x = ordered_scan(x, KEYS, ["_at", "role", "text"], sums=["one"], after=["initial"], cuts=cuts)
    x = written(x.withColumns({"n": F.col("sum_one"), "said": F.md5("text")}), "turns")
    firsts = x.groupBy(*KEYS, "role", "said").agg(F.min("n").alias("n")).select(*KEYS, "n", F.lit(True).alias("new"))
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = (
        F.when(~F.col("text").rlike(visible), "blank").when(F.col("new").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    pair = F.concat("initial", "after_initial")
    return x.join(firsts, [*KEYS, "n"], "left").select(
        *KEYS, "conv_id", "n", "turn", "role", "text", "initial", fault.alias("fault"), (~pair.isin("su", "ua", "au")).alias("illegal")
    )


def find_edits(numbered: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits of every chunk of each conversation: ``edits``, a letter each, and the ``states`` after them."""
    spark = numbered.sparkSession
    ship_package(spark)
    role = F.coalesce(*(F.when(F.col("initial") == r, i) for i, r in enumerate("sua")), F.lit(3))
    code = role + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    chunks = numbered.groupBy(*KEYS, F.floor((F.col("n") - 1) / chunk_turns).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("n", F.lpad(F.hex(code), 2, "0").alias("code")))).alias("codes")
    )
    behind = Window.partitionBy(*KEYS).orderBy("chunk")
    guess = F.array(*map(F.lit, (0, 0, 0, 0))).cast("array<bigint>")
    chunks = chunks.select(
        *KEYS, "chunk", F.size("codes").alias("n"), F.unhex(F.array_join("codes.code", "")).alias("codes"), F.lead("chunk").over(behind).isNull().alias("last")
    ).withColumn("behind", F.when(F.col("last"), F.array(*map(F.lit, END)).cast("array<bigint>")).otherwise(guess))
    schema = chunks.withColumn("costs", guess).schema
    chunks = written(chunks.mapInPandas(_backward, schema), "chunks")
    several = not chunks.where("NOT last").isEmpty()
    while several:
        found = chunks.withColumn("found", F.coalesce(F.lead("costs").over(behind), "behind"))
        differs = F.transform("found", lambda c: c - F.array_min("found")) != F.transform("behind", lambda c: c - F.array_min("behind"))
        found = written(found.withColumn("differs", differs), "chunks")
        if found.where("differs").isEmpty():
            break
        again = found.where("differs").drop("differs")
        chunks = written(found.where("NOT differs").select(*chunks.columns).unionByName(again.mapInPandas(_fixed_up, schema)), "chunks")
    chunks = chunks.withColumn("entry", F.lit(0))
    if several:
        cut = chunks.join(chunks.where("NOT last").select(*KEYS).distinct(), KEYS, "left_semi")
        exits = cut.mapInPandas(_exits, cut.select(*KEYS, "chunk", F.col("behind").alias("exits")).schema)
        path = F.aggregate(
            "ways",
            F.array(F.lit(0).cast("long")),
            lambda done, way: F.concat(done, F.array(F.element_at(way["exits"], (F.element_at(done, -1) + 1).cast("int")))),
        )
        entries = exits.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("chunk", "exits"))).alias("ways"))
        entries = entries.select(*KEYS, F.posexplode(path).alias("chunk", "_entry"))
        chunks = chunks.join(entries, [*KEYS, "chunk"], "left").withColumn("entry", F.coalesce("_entry", F.lit(0)).cast("int")).drop("_entry")
    out = chunks.select(*KEYS, "chunk", F.lit("").alias("edits"), F.array(F.lit(0)).alias("states"), F.lit(0).cast("long").alias("price")).schema
    return written(chunks.mapInPandas(_edited, out), "edits")


def repaired_turns(numbered: DataFrame, edits: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The turns of the repaired conversations: ``chunk`` and ``step`` order them, texts put in are empty."""
    step = F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), "states")).alias("step", "e")
    x = edits.where("edits != ''").select(*KEYS, "chunk", step).select(*KEYS, "chunk", "step", "e.*")
    w = Window.partitionBy(*KEYS, "chunk").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("n", F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(w) + F.col("chunk") * chunk_turns)
    x = x.where("edit != 'D'").withColumn("n", F.when(F.col("edit") != "I", F.col("n")))
    said = numbered.select(*KEYS, "n", F.col("role").alias("_role"), "text")
    role = F.when(F.col("edit") == "K", F.col("_role")).when(F.col("states") == 2, "user").otherwise("assistant")
    return x.join(said, [*KEYS, "n"], "left").select(*KEYS, "chunk", "step", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None

    def row(key, digest):
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], names=[*KEYS, "sha256"])

    for batch in batches:
        for *own, line in zip(*(batch.column(c).to_pylist() for c in (*KEYS, "line")), strict=True):
            if own != key:
                if key is not None:
                    yield row(key, digest)
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
    if key is not None:
        yield row(key, digest)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, a line ``role:text`` for each turn.

    Lines pass through in order, so that a conversation of any length takes no memory.
    """
    ship_package(repaired.sparkSession)
    lines = repaired.select(*KEYS, "chunk", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition(*KEYS).sortWithinPartitions(*KEYS, "chunk", "step")
    return ordered.mapInArrow(_digested, lines.select(*KEYS, F.col("line").alias("sha256")).schema)


def audit_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, and its cheapest repair.

    ``gaps`` counts turn numbers missing between the least and the greatest, ``blank``, ``duplicate`` and
    ``truncated`` the turns by first fault, ``illegal`` the neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit: Delete, Insert, Keep, Rerole; of equally cheap ones the least as
    text. ``cost`` is its price. Turns without a conversation are one conversation of their own. An empty
    table has no conversations.
    """
    numbered = written(number_turns(turns), "numbered")
    edits = find_edits(numbered, chunk_turns)
    facts = numbered.groupBy(*KEYS).agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    audit = edits.groupBy(*KEYS).agg(
        F.sum("price").alias("cost"), F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "edits")))["edits"], "").alias("audit")
    )
    repaired = repaired_turns(numbered, edits, chunk_turns)
    digests = conversation_digests(repaired)
    return facts.join(audit, KEYS).join(digests, KEYS, "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
