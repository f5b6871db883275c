"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that it keeps;
the last returns where their tokens lie in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontaminate import WINDOW, find_passages
from shelfscope.llm.near_copies import without_near_copies
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.repeats import without_repeats
from shelfscope.llm.tables import read, written
from shelfscope.llm.toxicity import THRESHOLD, fit, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    scored = score_toxicity(docs, fit(docs, read(spark, sf_dir, "labels")))
    return scored.where(scored["toxicity"] < THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that another one keeps."""
    return without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.

    An item shorter than a passage, such as a one-word answer, also stands in clean documents.
    It counts only beside a whole passage, which already settles the document.
    """
    words = F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    benchmark = read(spark, sf_dir, "benchmark").where(F.size(words) >= WINDOW)
    return find_passages(docs, benchmark).where("size(spans) = 0").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table of documents, each written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
