"""Reading the text tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.sinks import new_output_dir, write_table


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then reread files instead of repeating the work when an executor is lost.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, new_output_dir(spark, name)))
