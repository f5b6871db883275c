"""Quality rules on repetition: how much of a text stands in repeated n-grams and lines.

Rolling hashes find the n-grams that occur more than once in a text. The rules bound the
share of a text's characters inside them, for several lengths n, and inside repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read
from shelfscope.llm.words import VISIBLE, Words, find_words, mix, shingle_weights, slices
from shelfscope.session import ship_package

#: Highest share of a text's word characters inside repeated n-grams, by n. Every occurrence
#: counts, the first too, so a passage said twice weighs double.
MAX_REPEATED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
#: Highest share of a text's characters inside repeated lines.
MAX_LINES = 0.30
#: Most symbols a word on average.
MAX_SYMBOLS = 0.1
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
BASE_WINDOW = 3

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def _again(keys: np.ndarray) -> np.ndarray:
    """For each key, whether another one equals it."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def repeated_words(words: Words, lengths: list[int]) -> Iterator[np.ndarray]:
    """For each n in rising order: whether each word stands in an n-word window found twice or more in its text.

    A longer window can only repeat where the shorter ones at its start do, so each length
    looks at what the one before left.
    """
    stop = words.first[1:][words.text]
    at = np.arange(len(words.start))
    weight = shingle_weights(max(lengths))
    for n in lengths:
        at = at[at + n <= stop[at]]
        gram = np.zeros(len(at), np.uint64)
        for j in range(n):
            gram += words.hash[at + j] * weight[j]
        at = at[_again(_own(gram, words.text[at]))]
        covered = np.zeros(len(words.start), bool)
        for j in range(n):
            covered[at + j] = True
        yield covered


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters, symbols, repeated lines and n-grams."""
    words = find_words(texts, VISIBLE, lower=False)
    letters = ((words.data & 0xC0) != 0x80) & VISIBLE[words.data]
    before = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    chars = before[words.end] - before[words.start]

    end = np.flatnonzero(words.data == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    size = before[end] - before[start]
    start, end, size = start[size > 0], end[size > 0], size[size > 0]
    text = np.searchsorted(words.text_at, start, side="right") - 1
    first = np.zeros(len(start), bool)
    first[np.unique(_own(words.span_hash(start, end), text), return_index=True)[1]] = True
    rows = len(words.text_at) - 1
    repeated = repeated_words(words, [BASE_WINDOW, *MAX_REPEATED])
    out = {
        "n_words": np.diff(words.first),
        "word_chars": _sums(letters, words.text_at),
        "n_symbols": _sums(_SYMBOL[words.data], words.text_at),
        "n_dup_lines": np.bincount(text[~first], minlength=rows),
        "dup_line_chars": np.bincount(text[~first], size[~first], rows).astype(np.int64),
        "n_repeat_words": _sums(next(repeated), words.first),
    }
    return out | {f"chars_{n}": _sums(chars * covered, words.first) for n, covered in zip(MAX_REPEATED, repeated, strict=True)}


def _measured(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                out = {n: part.column(i) for i, n in enumerate(part.schema.names)}
                out["repetition"] = pa.StructArray.from_arrays(*zip(*((pa.array(v, pa.int64()), k) for k, v in measures(part.column(column)).items()), strict=True))
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def measure_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``repetition`` of counts, replacing a column of that name.

    A null text counts as empty, and an empty one has zeros throughout.
    """
    ship_package(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words", *(f"chars_{n}" for n in MAX_REPEATED)]
    docs = docs.drop("repetition")
    schema = docs.withColumn("repetition", F.expr(f"cast(null as struct<{', '.join(f'{n}:bigint' for n in names)}>)")).schema
    return docs.mapInArrow(_measured(text), schema)


def passes(repetition: str = "repetition"):
    """Column: whether a text keeps within all limits on repetition and symbols."""
    r = F.col(repetition)
    ok = (r["dup_line_chars"] <= MAX_LINES * r["word_chars"]) & (r["n_symbols"] <= MAX_SYMBOLS * r["n_words"])
    for n, most in MAX_REPEATED.items():
        ok &= r[f"chars_{n}"] <= most * r["word_chars"]
    return ok


def repetition_rules(spark: SparkSession, path: str) -> DataFrame:
    """Counts and the verdict of the repetition rules for each document."""
    r = measure_repetition(read(spark, path, "documents").select("doc_id", "text"))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        r.select("doc_id", *(F.col(f"repetition.{n}") for n in base), passes().alias("fine"))
        .withColumn("base_failed", failed)
        .select("doc_id", *base, "base_failed", (~failed & F.col("fine")).alias("kept"))
    )
