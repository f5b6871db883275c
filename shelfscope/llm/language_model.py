"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts with counts of what followed them. A byte is predicted
from the longest known context; one never seen there costs an escape to the next shorter
context, where the bytes already ruled out no longer compete. The longest contexts are looked up in
each task if they make up a stated share of the text, so the table there has a fixed greatest size;
the probabilities after all others are joined.

A plain score by word frequencies stands beside it. Frequent words are looked up in each
task, the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, written
from shelfscope.llm.toxicity import fold
from shelfscope.llm.words import VISIBLE, find_words, slices, text_bytes
from shelfscope.session import ship_package

#: Bytes of the longest context.
ORDER = 3
#: A longest context is looked up in the tasks if it precedes at least this share of all bytes.
CONTEXT_SHARE = 2.0**-16
#: A word is looked up in the tasks if it makes up at least this share of all words.
WORD_SHARE = 2.0**-22
#: Ends a text and fills the context before it; no UTF-8 text holds this byte.
END = 255
#: The key of the token that ends a text.
END_TOKEN = 0


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end of each text, the ``ORDER`` bytes before it and itself; where each text begins."""
    raw, at = text_bytes(texts, bytes([END]) * ORDER)
    data = np.concatenate([np.full(ORDER, END, np.uint32), raw.astype(np.uint32)])
    gram = data[ORDER:].copy()
    for j in range(1, ORDER + 1):
        gram |= data[ORDER - j : len(data) - j] << np.uint32(8 * j)
    scored = np.ones(len(raw), bool)
    for j in range(1, ORDER):
        scored[at[1:] - j] = False
    return gram[scored], at - np.arange(len(at)) * (ORDER - 1)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, which = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, key, n): how often each gram (word false) and each word's hash occurs in a batch."""
    for batch in batches:
        found = {False: ([], []), True: ([], [])}
        for part in slices(batch):
            words = find_words(part.column("text"), VISIBLE)
            for kind, values in ((False, grams(part.column("text"))[0].astype(np.int64)), (True, words.hash.view(np.int64))):
                key, n = np.unique(values, return_counts=True)
                found[kind][0].append(key)
                found[kind][1].append(n)
        found[True][0].append(np.array([END_TOKEN]))
        found[True][1].append(np.array([batch.num_rows]))
        for kind, (keys, counts) in found.items():
            if keys:
                key, n = _merged(keys, counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind)), pa.array(key), pa.array(n)], names=["word", "key", "n"])


def _after_unseen(seen: np.ndarray, count: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Probabilities after an escape from contexts that have ``seen`` some bytes, by the next shorter ones' ``count`` and ``after``."""
    left = np.where(seen, 0, count)
    new = (left > 0).sum(axis=1)
    room = left.sum(axis=1) + new
    scale = np.where(room > 0, room, 1)[:, None]
    escaped = np.where(room > 0, new / scale[:, 0], 1.0)[:, None] * after
    return np.where(left > 0, left / scale, escaped)


def _logs(count: np.ndarray, after: np.ndarray) -> np.ndarray:
    """log10 probabilities of all bytes after contexts, from what followed them and what comes after an escape."""
    seen = count > 0
    kinds = seen.sum(axis=1)[:, None]
    share = count.sum(axis=1)[:, None] + kinds
    return np.log10(np.maximum(np.where(seen, count / share, kinds / share * after), 1e-300)).astype(np.float32)


class Trie:
    """log10 probabilities of every byte after every context of ``levels``."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``levels[k]``: contexts of k bytes with the bytes that followed them and how often."""
        tables, self.at, rows = [], [], 0
        below = None
        for k, (context, symbol, n) in enumerate(levels):
            keys, which = np.unique(context, return_inverse=True)
            count = np.zeros((len(keys), 256))
            count[which, symbol] = n
            seen = count > 0
            if below is None:  # what no context has seen is equally likely
                after = np.repeat(1.0 / np.maximum(256 - seen.sum(axis=1), 1)[:, None], 256, axis=1)
            else:
                parent = below["row"][keys & ((1 << 8 * (k - 1)) - 1)]
                after = _after_unseen(seen, below["count"][parent], below["after"][parent])
            tables.append(_logs(count, after))
            row = np.full(1 << 8 * k, -1, np.int32)
            row[keys] = np.arange(len(keys))
            self.at.append(np.where(row >= 0, row + rows, -1).astype(np.int32))
            rows += len(keys)
            below = {"row": row, "count": count, "after": after, "logs": tables[-1]}
        self.longest = below
        self.table = np.concatenate(tables).reshape(-1)

    def score(self, gram: np.ndarray) -> np.ndarray:
        context, symbol = gram >> np.uint32(8), gram & np.uint32(255)
        row = self.at[ORDER][context]
        for k in range(ORDER - 1, -1, -1):
            open_ = np.flatnonzero(row < 0)
            if not len(open_):
                break
            row[open_] = self.at[k][context[open_] & np.uint32((1 << 8 * k) - 1)]
        return self.table[row.astype(np.int64) * 256 + symbol]


def _levels(counts: DataFrame, rare: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The contexts of each length with what followed them, from counts (key, n) of grams; of the longest, those not ``rare``."""
    out = []
    for k in range(ORDER + 1):
        found = counts.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
        found = found.withColumn("context", F.shiftright("key", 8))
        if k == ORDER:
            found = found.join(rare, "context", "left_anti")
        found = found.select("context", F.col("key").bitwiseAND(F.lit(255)).alias("symbol"), "n").toArrow()  # at most 2**16 contexts
        out.append(tuple(found.column(c).to_numpy() for c in ("context", "symbol", "n")))
    return out


def _corrected(shared):
    """(context, more): what each rare context adds to the log10 probability of each byte after the next shorter one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = Trie(shared.value[0][:ORDER]).longest
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                context, followed = part.column("context"), part.column("followed")
                count = np.zeros((part.num_rows, 256))
                symbol, n = (x.to_numpy() for x in followed.flatten().flatten())
                count[np.repeat(np.arange(part.num_rows), followed.value_lengths().to_numpy()), symbol] = n
                parent = below["row"][context.to_numpy() & ((1 << 8 * (ORDER - 1)) - 1)]
                more = _logs(count, _after_unseen(count > 0, below["count"][parent], below["after"][parent])) - below["logs"][parent]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * 256), pa.array(more.reshape(-1)))
                yield pa.RecordBatch.from_arrays([context, lists], names=["context", "more"])

    return run


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, known, gain = shared.value
        trie = Trie(levels)
        for batch in batches:
            for part in slices(batch):
                gram, at = grams(part.column("text"))
                total = np.concatenate([[0], np.cumsum(trie.score(gram), dtype=np.float64)])
                open_ = trie.at[ORDER][gram >> np.uint32(8)] < 0
                opened = np.concatenate([[0], np.cumsum(open_)])[at].astype(np.int32)
                words = find_words(part.column("text"), VISIBLE)
                keys = words.hash.view(np.int64)
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = known[place] == keys
                rows = part.num_rows
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(words.text[~found], minlength=rows))]).astype(np.int32)), pa.array(keys[~found]))
                out = {n: part.column(i) for i, n in enumerate(part.schema.names) if n != "text"}
                out |= {
                    "n_tokens": pa.array(np.diff(words.first) + 1),
                    "n_frequent": pa.array(np.bincount(words.text[found], minlength=rows)),
                    "gain": pa.array(np.bincount(words.text[found], gain[place[found]], rows).astype(np.float64)),
                    "rare": rare,
                    "open": pa.ListArray.from_arrays(pa.array(opened), pa.array(gram[open_].astype(np.int64))),
                    "score": pa.array(total[at[1:]] - total[at[:-1]]),
                }
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """log10 probabilities of the texts of ``docs`` under models of the texts of ``learn_from``.

    ``docs`` loses its text and gains ``score`` (PPM over its bytes and end), ``n_tokens``
    (words and one end), ``n_known`` (those that the other texts hold), ``base_score``
    (word frequencies with one added to each count) and ``train_tokens``, in place of columns
    of those names. A null or empty
    text has only its end. Without texts to learn from, all bytes are equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = learn_from.select("text").mapInArrow(_counted, "word boolean, key bigint, n bigint").groupBy("word", "key").agg(F.sum("n").alias("n"))
    counts = written(counts, "counts")
    words = counts.where("word").select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = words.where(F.col("key") == END_TOKEN).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = words.where((F.col("n") >= WORD_SHARE * tokens) & (F.col("key") != END_TOKEN)).toArrow().sort_by("key")  # at most 2**22 words
    known, n = (np.append(often.column(c).to_numpy(), v) for c, v in (("key", 2**63 - 1), ("n", 0)))
    followed = counts.where("not word").select("key", "n", F.shiftright("key", 8).alias("context"))
    size = followed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rare_contexts = followed.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") < CONTEXT_SHARE * size).select("context")
    levels = _levels(followed, rare_contexts)
    if not len(levels[0][0]):
        levels = [(np.zeros(1, np.int64), np.array([END]), np.array([1]))] + [(np.empty(0, np.int64),) * 3] * ORDER
    shared = spark.sparkContext.broadcast((levels, known, np.log10(n + 1.0)))
    docs = docs.drop("score", "n_tokens", "n_known", "base_score", "train_tokens", "n_frequent", "gain", "rare", "more", "n_rare", "open", "longer")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_tokens bigint, n_frequent bigint, gain double, rare array<bigint>, open array<bigint>, score double"])
    scored = written(docs.mapInArrow(_scored(shared), schema).withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("_row", F.explode("rare").alias("key")).join(words, "key").groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("n_rare"))
    followed = followed.join(rare_contexts, "context").groupBy("context").agg(F.collect_list(F.struct(F.col("key").bitwiseAND(F.lit(255)).alias("symbol"), "n")).alias("followed"))  # at most 256 bytes
    after_rare = followed.mapInArrow(_corrected(shared), "context bigint, more array<float>")
    places = scored.select("_row", F.explode("open").alias("gram")).withColumn("context", F.shiftright("gram", 8))
    longer = places.join(after_rare, "context").groupBy("_row").agg(F.sum(F.col("more")[F.col("gram").bitwiseAND(F.lit(255)).cast("int")].cast("double")).alias("longer"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("rare", "open").join(rare, "_row", "left").join(longer, "_row", "left").withColumns({
        "score": F.col("score") + zero("longer"),
        "n_known": F.col("n_frequent") + zero("n_rare") + F.lit(int(end > 0)),
        "base_score": F.col("gain") + zero("more") + float(np.log10(end + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1)),
        "train_tokens": F.lit(tokens).cast("long"),
    }).drop("_row", "n_frequent", "n_rare", "gain", "more", "longer")


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is; every seventh one is held out from learning."""
    docs = read(spark, path, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
