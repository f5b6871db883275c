"""A keyed history table kept as immutable parts, merged by key without duplicates.

Each merge writes a new part with the rows whose keys the table lacks, so re-running a
merge leaves the table as it was and no written row is written again. A part counts once
its ``_SUCCESS`` marker exists; what a killed run left behind is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _folders(spark: SparkSession, location: str) -> dict[str, bool]:
    """All part folders of the table, and whether each is complete."""
    fs, root = _fs(spark, location)
    if not fs.exists(root):
        return {}
    paths = [status.getPath() for status in fs.listStatus(root)]
    return {p.getName(): fs.exists(p.suffix("/_SUCCESS")) for p in paths if p.getName().startswith("v")}


def read_history(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    parts = sorted(name for name, complete in _folders(spark, location).items() if complete)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{location.rstrip('/')}/{name}" for name in parts))


def merge_into_history(spark: SparkSession, location: str, arrivals: DataFrame, key: str) -> str | None:
    """Add the rows of ``arrivals`` whose ``key`` is new; returns the new part or None.

    Rows whose key is already present are left as they are (rows sharing a key are
    identical copies), so repeating a run, or any split and order of runs, converges to
    one row per key.
    """
    current = read_history(spark, location, arrivals.schema)
    fresh = arrivals.dropDuplicates([key]).join(current.select(key), key, "left_anti")
    if fresh.isEmpty():
        return None
    number = max((int(name[1:]) for name in _folders(spark, location)), default=0) + 1
    target = f"{location.rstrip('/')}/v{number:08d}"
    fresh.write.mode("errorifexists").parquet(target)
    return target


def frozen_copy(location: str, df: DataFrame) -> DataFrame:
    """The first complete copy of ``df`` under ``location``, written now unless there is one."""
    spark = df.sparkSession
    parts = _folders(spark, location)
    if not any(parts.values()):
        df.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/v{len(parts) + 1:08d}")
    return read_history(spark, location, df.schema)
