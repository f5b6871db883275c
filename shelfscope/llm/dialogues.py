"""Dialogues told from each participant's side, for chat training.

For every participant of a conversation, the dialogue is rendered once with that speaker as
the assistant and all others as named users. Spans mark what the assistant says, which is
what a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read

#: Instructions, not a participant.
SYSTEM = "system"
#: Turns that are rendered together before a dialogue's pieces are joined.
PART_TURNS = 128
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, n_turns, text, trained) from ``turns`` (conv_id, turn, role, text).

    Each row holds a whole dialogue. Long ones are rendered in pieces by many tasks, so that
    only finished pieces meet in one. ``trained`` holds the character spans of the assistant's words with their closing mark.
    Repeated rows count once. A null text is empty, a null role is the speaker "unknown", a
    turn without a number comes first, and a row without a conversation is one by itself.
    Turns of equal number follow by role and text. A conversation of system turns alone has
    no participant and gives no rows.
    """
    alone = F.concat(F.lit("?"), F.xxhash64("turn", "role", "text"))
    turns = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id",
        F.coalesce(F.col("conv_id").cast("string"), alone).alias("_key"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    speakers = turns.where(F.col("role") != SYSTEM).select("_key", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    name = F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), F.col("role")))
    said = turns.join(speakers, "_key").select(
        "_key", "conv_id", "speaker", F.floor(F.col("turn") / PART_TURNS).alias("part"),
        F.struct("turn", "role", "text", F.concat(F.lit(OPEN), name, F.lit("\n")).alias("head"), own.alias("own")).alias("message"),
    )
    parts = said.groupBy("_key", "conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(done, m):
        begin = done["at"] + F.length(m["head"])
        end = begin + F.length(m["text"]) + len(CLOSE)
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["spans"]).alias("spans"))

    dialogue = ["_key", "conv_id", "speaker"]
    pieces = parts.select(
        *dialogue,
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["text"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("messages", start, add)["spans"].alias("spans"),
    )
    before = F.sum(F.length("text")).over(Window.partitionBy(*dialogue).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("before")).cast("int").alias("start"), (s["end"] + F.col("before")).cast("int").alias("end")))
    placed = pieces.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("piece", F.struct("part", "text", moved.alias("spans")))
    whole = placed.groupBy(*dialogue).agg(F.sum("n_turns").alias("n_turns"), F.array_sort(F.collect_list("piece")).alias("pieces"))
    return whole.select(
        "conv_id",
        "speaker",
        "n_turns",
        F.array_join("pieces.text", "").alias("text"),
        F.flatten("pieces.spans").alias("trained"),
    )


def dialogue_perspectives(spark: SparkSession, path: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return rotate_perspectives(read(spark, path, "conversations"))
