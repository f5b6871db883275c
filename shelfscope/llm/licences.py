"""Licence scan: which licences a text names or quotes, and where.

An index holds, for each rare word of the licence wordings, the wordings and positions where
it stands, with rarity counted over the scanned documents. Looking up a text's words gives
postings; a posting's place in the text, less its position in the wording, is where that
wording may begin. Places on which enough postings agree are kept if the wording's key phrase
stands there word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read
from shelfscope.llm.words import Words, find_words, slices
from shelfscope.session import ship_package

#: Short phrases that name a licence by themselves: phrase, label.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]
#: Usual licence wordings: label, wording, key phrase that must stand in the text.
WORDINGS = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "bsd license", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("creative-commons", "licensed under a creative commons attribution license", "creative commons"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("public-domain", "free and unencumbered software released into the public domain", "released into the public domain"),
]
#: Rare words of a wording that are looked up, and the share of them that must agree on a place.
RARE_WORDS = 3
AGREEING = 0.6


@dataclass
class Index:
    """Postings by word, and the wordings as one row each, filled up with the word -1."""

    labels: list[str]
    base: list[bool]
    #: Postings of word ``w`` lie from ``first[w]`` to ``first[w + 1]``.
    first: np.ndarray
    wording: np.ndarray
    position: np.ndarray
    #: Postings of each wording that must agree on a place.
    least: np.ndarray
    words: np.ndarray
    #: Each word's share of its wording, by rarity.
    share: np.ndarray
    #: Which words belong to the key phrase.
    key: np.ndarray


def _wordings() -> list[tuple[str, bool, list[str], list[str]]]:
    named = [(label, True, phrase.split(), phrase.split()) for phrase, label in PHRASES]
    return named + [(label, False, text.split(), key.split()) for label, text, key in WORDINGS]


def vocabulary() -> list[str]:
    """All words of the wordings, sorted."""
    return sorted({w for _, _, words, _ in _wordings() for w in words})


def build_index(in_texts: dict[str, int], n_texts: int) -> Index:
    """Postings of each wording's rarest words, given the number of texts that hold each word."""
    known, wordings = vocabulary(), _wordings()
    number = {w: i for i, w in enumerate(known)}
    idf = np.array([math.log((n_texts + 1) / (in_texts.get(w, 0) + 1)) + 1e-6 for w in known])
    shape = len(wordings), max(len(words) for _, _, words, _ in wordings)
    ids, share, key, postings = np.full(shape, -1), np.zeros(shape), np.zeros(shape, bool), []
    for i, (_, _, words, phrase) in enumerate(wordings):
        own = np.array([number[w] for w in words])
        ids[i, : len(own)], share[i, : len(own)] = own, idf[own] / idf[own].sum()
        at = next(j for j in range(len(words)) if words[j : j + len(phrase)] == phrase)
        key[i, at : at + len(phrase)] = True
        postings += [(own[j], i, j) for j in np.argsort(-idf[own], kind="stable")[:RARE_WORDS]]
    word, wording, position = np.array(sorted(postings)).T
    least = np.ceil(AGREEING * np.bincount(wording)).astype(int)
    first = np.searchsorted(word, np.arange(len(known) + 1))
    return Index([w[0] for w in wordings], [w[1] for w in wordings], first, wording, position, least, ids, share, key)


def _word_ids(words: Words, known: pa.Array) -> np.ndarray:
    """Each word's index in the vocabulary, or -1."""
    vocabulary_hash = find_words(known).hash
    order = np.argsort(vocabulary_hash)
    at = np.minimum(np.searchsorted(vocabulary_hash[order], words.hash), len(order) - 1)
    return np.where(vocabulary_hash[order][at] == words.hash, order[at], -1)


def places(ids: np.ndarray, words: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stands in the texts: number of the wording, where its key phrase begins, and its share found there."""
    size, longest = np.where(ids >= 0, np.diff(index.first)[ids], 0), index.words.shape[1]
    at = np.repeat(np.arange(len(ids)), size)
    posting = np.arange(len(at)) + np.repeat(index.first[ids] - (np.cumsum(size) - size), size)
    # One number for the wording and its possible beginning, which may lie before the first word.
    span = len(ids) + longest
    place, agreeing = np.unique(index.wording[posting] * span + at - index.position[posting] + longest, return_counts=True)
    place = place[agreeing >= index.least[place // span]]
    wording, begin = place // span, place % span - longest
    key = begin + index.key.argmax(axis=1)[wording]
    inside = (key >= 0) & (key < len(ids))
    wording, begin, key = wording[inside], begin[inside], key[inside]
    at = begin[:, None] + np.arange(longest)
    near = np.clip(at, 0, max(len(ids) - 1, 0))
    same = (at == near) & (ids[near] == index.words[wording]) & (words.text[near] == words.text[key][:, None])
    whole = (same | ~index.key[wording]).all(axis=1)
    return wording[whole], key[whole], (same * index.share[wording]).sum(axis=1)[whole]


def _scan(column: str, index: Index):
    known = pa.array(vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                words = find_words(part.column(column))
                wording, at, share = places(_word_ids(words, known), words, index)
                text = words.text[at]
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i, w, k, s in zip(text.tolist(), wording.tolist(), (at - words.first[text]).tolist(), share.tolist(), strict=True):
                    found[i].append({"label": index.labels[w], "phrase": index.base[w], "word": k, "share": min(1.0, s)})
                out = {n: part.column(i) for i, n in enumerate(part.schema.names)}
                out["n_words"] = pa.array(np.diff(words.first), pa.int64())
                out["licences"] = pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())])))
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def _count(column: str):
    """Per batch: in how many texts each vocabulary word stands; the last row counts the texts."""
    known = vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = len(known), np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, column):
                words = find_words(part.column(column))
                ids = _word_ids(words, pa.array(known))
                hit = ids >= 0
                pairs = np.unique(words.text[hit] * n + ids[hit])
                total += np.bincount(pairs % n, minlength=n + 1)
                total[n] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*known, ""]), pa.array(total)], names=["word", "n"])

    return run


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and an array ``licences`` of what was found, by label and place.

    ``word`` is where the phrase or key phrase begins, counted in words from 0; ``share``
    is how much of the wording stands there, weighted by rarity. Columns of those names
    are replaced. A null text counts as empty and holds nothing.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "licences")
    counted = docs.select(text).mapInArrow(_count(text), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    in_texts = {r["word"]: r["n"] for r in counted.collect()}  # one row for each word of the wordings
    schema = docs.withColumns({
        "n_words": F.lit(None).cast("bigint"),
        "licences": F.expr("cast(null as array<struct<label:string,phrase:boolean,word:bigint,share:double>>)"),
    }).schema
    return docs.mapInArrow(_scan(text, build_index(in_texts, in_texts.pop("", 0))), schema)


def licence_labels(spark: SparkSession, path: str) -> DataFrame:
    """The licences that each document names or quotes, with the places of the short phrases."""
    found = scan_licences(read(spark, path, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda x: x["phrase"])
    joined = lambda xs: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(xs, lambda x: x["label"]))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
