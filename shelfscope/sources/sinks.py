"""Writing results: every job writes to a fresh folder and never over its inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``); a session
    without one uses a subfolder of its warehouse (``spark.sql.warehouse.dir``). Both are
    folders the cluster names; the library never invents a machine-local one.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfscope-work"
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder path that no earlier run used, under ``root`` or the work root."""
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, location: str, fmt: str = "parquet", partition_by=None) -> str:
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table to a new folder of ``job`` and read back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, new_output_dir(spark, job)))


def write_text(df: DataFrame, column: str, location: str) -> str:
    """Write one text line per row of ``column``."""
    df.select(df[column].alias("value")).write.mode("errorifexists").text(location)
    return location


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written copy.

    Long jobs that reuse an expensive intermediate cut its lineage here, so a lost
    executor re-reads files instead of recomputing from the raw tables. The copy is a parquet
    table under the work root: unlike ``checkpoint()``, which computes its last stage twice and keeps
    whole rows uncompressed, it is computed once and read by column.
    """
    location = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
