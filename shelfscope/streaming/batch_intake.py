"""Streaming stock batch intake: forms validated as they arrive, valid ones loaded typed,
invalid ones quarantined with their reasons. A batch id already seen is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.batches import batch_intake
from shelfscope.schemas import RAW_BATCHES
from shelfscope.sources.history import frozen_copy
from shelfscope.sources.tables import Tables
from shelfscope.streaming.sinks import file_stream


def start_batch_intake(spark: SparkSession, t: Tables, source: str, output: str, checkpoint: str, files_per_batch=None):
    """Validate each micro-batch against products and organizations as they were at start.

    The two reference tables are copied once into the output folder when the job starts
    (unless a copy from an earlier run of the same job is there), so every micro-batch,
    including one replayed after a restart, checks against the same snapshot.
    """
    from shelfscope.plans.batches import load_batches

    base = output.rstrip("/")
    frozen = Tables.of(
        spark, **{name: frozen_copy(f"{base}/reference/{name}", getattr(t, name)) for name in ("products", "organizations")}
    )
    raw = file_stream(spark, source, RAW_BATCHES, files_per_batch).dropDuplicates(["batch_id"])

    def write(df: DataFrame, batch_id: int) -> None:
        verdicts = batch_intake(frozen, raw=df)
        verdicts.write.mode("overwrite").parquet(f"{base}/verdicts/micro_batch={batch_id}")
        stored = spark.read.parquet(f"{base}/verdicts/micro_batch={batch_id}")
        loaded, quarantined = load_batches(frozen, df, stored)
        loaded.write.mode("overwrite").parquet(f"{base}/batches/micro_batch={batch_id}")
        quarantined.write.mode("overwrite").parquet(f"{base}/quarantine/micro_batch={batch_id}")

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def intake_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/verdicts").drop("micro_batch")
