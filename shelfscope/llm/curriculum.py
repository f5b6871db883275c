"""A training mix of sources whose weights change over time.

Each source has a base weight, which sets how many words of it training takes in all, and a schedule,
which sets when. Training is cut into phases of equal length; a source's demand in a phase follows its
factor there. Its documents lie end to end in a fixed random order, said again as often as its target needs.
Integrating the schedule gives the words demanded up to any time, and its inverse the time at which a
document's turn comes. All sources then share one order of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, written
from shelfscope.operators.sequence import global_row_number, large_key_cuts, ordered_scan

#: Base weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: For each of these weights, its factor in each phase: heavy sources first, light ones towards the end.
PHASES = ((1.5, 1.2, 0.8, 0.5), (1.0, 1.0, 1.0, 1.0), (0.4, 0.8, 1.2, 1.6))
#: How often a document is taken at most.
PASSES = 3
#: Stretches of a source's order whose sizes are summed apart, so that no source lies in one task.
STRETCHES = 1024
#: Rows that one task scans when sources are very many.
LARGE = 1_000_000
SOURCE = ["_none", "_source"]


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, phases: Sequence[Sequence[float]] = PHASES) -> DataFrame:
    """Words to take of each source, and its demand up to the end of each phase as a share of them.

    Sources share the words of all documents by weight. None gives more than ``PASSES`` times its own;
    what it can't give goes to the others by weight. Raising one common level until the words are shared
    out does this: a source gives its weight times the level, or its most.
    """
    x = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    x = written(global_row_number(x, [], SOURCE, "rank"), "sources")
    turn = (F.col("rank") - 1) % len(weights) + 1
    element = lambda values: F.element_at(F.array(*values), turn)
    demand = [[sum(p[: i + 1]) / sum(p) for i in range(len(p))] for p in phases]
    x = x.withColumns(
        {
            "all": F.lit(0),
            "weight": element([F.lit(float(w)) for w in weights]),
            "demand": element([F.array(*map(F.lit, d)) for d in demand]),
            "most": PASSES * F.col("source_size"),
        }
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    total, weight = x.agg(F.sum("source_size"), F.sum("weight")).first()
    scanned = ordered_scan(x, ["all"], ["full_at", "rank"], ["most", "weight"], cuts=large_key_cuts(x, ["all"], "full_at", LARGE))
    level = (F.lit(total or 0) - F.col("sum_most") + F.col("most")) / (F.lit(weight or 0.0) - F.col("sum_weight") + F.col("weight"))
    level = scanned.where(level <= F.col("full_at")).agg(F.min_by(level, F.struct("full_at", "rank"))).first()[0]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    return x.select(*SOURCE, "source_size", "demand", F.coalesce(target, F.lit(0.0)).alias("target"))


def _time(share: Column, demand: Column) -> Column:
    """When a source's demand reaches ``share``, from 0 to 1 over the whole training."""
    phase = F.least(F.size(F.filter(demand, lambda d: d <= share)), F.size(demand) - 1)
    before = F.when(phase > 0, F.get(demand, phase - 1)).otherwise(0.0)
    return (phase + (share - before) / (F.get(demand, phase) - before)) / F.size(demand)


def schedule_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, phases: Sequence[Sequence[float]] = PHASES
) -> DataFrame:
    """One row per document of ``docs`` (doc_id, source, text) with what the mix takes of it, and when.

    ``takes`` has one entry for each time that the document is taken: ``at``, its place in training from 0 to 1,
    and ``words``, how many of its first words; only the last document of a source's target is cut.
    ``taken`` is their sum. A null text has no words; documents without a source are one source, the last. Repeated
    rows are documents of their own. The same rows give the same mix, however they are stored. Other columns are left out.
    """
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            F.col("source").isNull().alias("_none"),
            F.coalesce("source", F.lit("")).alias("_source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("place"),
        ).withColumn("stretch", F.pmod(F.shiftright("place", 32), F.lit(STRETCHES))),
        "sizes",
    )
    stretch = [*SOURCE, "stretch"]
    earlier = Window.partitionBy(*SOURCE).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.groupBy(*stretch).agg(F.sum("size").alias("words")).select(*stretch, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    begins = begins.join(source_targets(sizes, weights, phases), SOURCE)
    inside = Window.partitionBy(*stretch).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    x = sizes.withColumn("_upto", F.sum("size").over(inside)).join(begins, stretch)
    begin = F.col("begin") + F.col("_upto") - F.col("size")
    words = F.round("target").cast("long")

    def take(n: int) -> Column:
        start = begin + n * F.col("source_size")
        left = F.least(F.col("size"), words - start)
        return F.when(left > 0, F.struct(_time(start / words, F.col("demand")).alias("at"), left.alias("words")))

    takes = F.array_compact(F.array(*map(take, range(PASSES))))
    x = x.select("doc_id", "source", "size", "source_size", "target", takes.alias("takes"))
    return x.withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]))


def training_order(scheduled: DataFrame) -> DataFrame:
    """Every taking of a document in order of training, sorted across the whole output."""
    return scheduled.select("doc_id", "source", F.explode("takes").alias("t")).select("doc_id", "source", "t.*").orderBy("at", "source", "doc_id")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """What the mix takes of every document, in order of its first place in training; documents left out come last."""
    x = schedule_documents(read(spark, path, "documents").select("doc_id", "source", "text"))
    first = F.get("takes", F.lit(0))["at"]
    return x.select("doc_id", "size", "source_size", "target", "taken", first.alias("position"), "takes").orderBy(F.asc_nulls_last("position"), "doc_id")
