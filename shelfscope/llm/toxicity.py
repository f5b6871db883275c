"""Toxicity by compression distance.

Two zstandard dictionaries are made, one from words that mark toxic texts and one from
ordinary words. A window of text that compresses much better with the toxic dictionary
speaks for toxicity. Windows are single words, so a task measures each distinct word once.
How many windows pass each threshold is turned into a probability by a logistic model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read
from shelfscope.llm.words import find_words, slices
from shelfscope.session import ship_package

#: Most labelled texts of each kind that the model is fitted on.
SAMPLE = 3000
#: Words of the ordinary dictionary.
ORDINARY_WORDS = 6000
#: A word marks toxic texts if it stands in this many of them, and in no ordinary one.
LEAST_TEXTS = 4
LEVEL = 9
#: A window passes if it takes at most this many bytes, and at least ``GAIN`` fewer than with the ordinary dictionary.
THRESHOLDS = (17, 18, 19)
GAIN = 4
THRESHOLD = 0.7
REMEMBERED = 2_000_000


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(" ".join(["", *words, ""]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


@dataclass
class Model:
    toxic: list[str]
    ordinary: list[str]
    weights: list[float]


class Meter:
    """Counts each text's windows by threshold, with the distinct words seen so far remembered."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.passed = np.empty(0, np.uint64), np.empty(0, np.int8)

    def _passes(self, word: str) -> int:
        """How many thresholds the window passes; it holds the word thrice, as zstandard stores shorter input as it is."""
        window = f" {word} ".encode() * 3
        size = len(self.toxic.compress(window))
        if size > THRESHOLDS[-1] or len(self.ordinary.compress(window)) - size < GAIN:
            return 0
        return sum(size <= t for t in THRESHOLDS)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """For each text and threshold, how many words pass; the last column counts all words."""
        words = find_words(texts)
        keys, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            passed = np.fromiter(map(self._passes, words.strings(first[new])), np.int8, int(new.sum()))
            at = np.searchsorted(self.keys, keys[new])
            self.keys, self.passed = np.insert(self.keys, at, keys[new]), np.insert(self.passed, at, passed)
        passed = self.passed[np.searchsorted(self.keys, keys)][which] if len(keys) else np.empty(0, np.int8)
        rows = len(words.text_at) - 1
        columns = [np.bincount(words.text[passed >= len(THRESHOLDS) - k], minlength=rows) for k in range(len(THRESHOLDS))]
        return np.stack([*columns, np.diff(words.first)], axis=1)


def _features(counts: np.ndarray) -> np.ndarray:
    hits, words = counts[:, :-1], np.maximum(counts[:, -1:], 1)
    return np.hstack([np.ones((len(counts), 1)), np.log1p(hits), 10 * np.sqrt(hits / words)])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def _sample(docs: DataFrame, labels: DataFrame, toxic: int) -> list[str]:
    """Texts of at most ``SAMPLE`` labelled documents, the same ones each time."""
    chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    return [r["text"] or "" for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").toLocalIterator()]


def _parts(texts: list[str]) -> Iterator[pa.Array]:
    """The texts in slices, so that the memory for their words stays small."""
    return (part.column("text") for part in slices(pa.record_batch({"text": pa.array(texts, pa.string())})))


def _texts_with(texts: list[str]) -> Counter:
    """In how many texts each word stands."""
    seen = Counter()
    for part in _parts(texts):
        words = find_words(part)
        for i in range(len(part)):
            seen.update(set(words.strings(np.arange(words.first[i], words.first[i + 1]))))
    return seen


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts that ``labels`` (doc_id, toxic) marks with 0 or 1; other labels are ignored.

    Half of the sample chooses the dictionaries' words, the other half sets the weights.
    With no texts of one kind, the model finds nothing toxic.
    """
    texts = [_sample(docs, labels, kind) for kind in (0, 1)]
    if not all(len(t) > 1 for t in texts):
        return Model([], [], [-30.0] + [0.0] * 2 * len(THRESHOLDS))
    seen = [_texts_with(own[::2]) for own in texts]
    toxic = sorted((w for w, n in seen[1].items() if n >= LEAST_TEXTS and w not in seen[0] and len(w) > 3), key=lambda w: (seen[1][w], w))
    ordinary = [w for w, _ in sorted(seen[0].items(), key=lambda x: (x[1], x[0]))[-ORDINARY_WORDS:]]
    meter = Meter(toxic, ordinary)
    x = np.vstack([_features(meter.counts(part)) for own in texts for part in _parts(own[1::2])])
    y = np.repeat([0.0, 1.0], [len(own[1::2]) for own in texts])
    return Model(toxic, ordinary, _logistic(x, y).tolist())


def _scored(column: str, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        meter = Meter(m.toxic, m.ordinary)
        for batch in batches:
            for part in slices(batch, column):
                z = _features(meter.counts(part.column(column))) @ np.array(m.weights)
                out = {n: part.column(i) for i, n in enumerate(part.schema.names)} | {"toxicity": pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))}
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, replacing one of that name. A null text counts as empty."""
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_scored(text, shared), docs.withColumn("toxicity", F.lit(None).cast("double")).schema)


def fold(doc_id: str, folds: int):
    """Column: a document's fold from 0, by the checksum of its id; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Each document's toxicity; every third document is held out from fitting."""
    docs = read(spark, path, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, path, "labels").where(fold("doc_id", 3) != 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
