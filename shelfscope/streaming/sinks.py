"""Idempotent micro-batch sinks and readers of the tables they build."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(location: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own partition.

    A batch replayed after a restart overwrites its own partition only, so the table
    never holds a batch twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{location.rstrip('/')}/micro_batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """The newest update of every key across all written batches."""
    updates = spark.read.parquet(location)
    cols = [c for c in updates.columns if c not in keys and c != "micro_batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("micro_batch")).alias("_r"))
    return latest.select(*keys, "_r.*")


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
