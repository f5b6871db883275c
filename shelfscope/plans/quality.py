"""Data quality, reference checks, approximate statistics and the stock log history merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import quality as Q
from shelfscope.operators import stock as K
from shelfscope.schemas import STOCK_LOG
from shelfscope.sources.history import merge_into_history, read_history
from shelfscope.sources.sinks import new_output_dir
from shelfscope.sources.tables import Tables


def stock_log_quality(spark: SparkSession, path: str) -> DataFrame:
    return Q.stock_log_quality(Tables(spark, path))


def sale_period_quality(spark: SparkSession, path: str) -> DataFrame:
    return Q.sale_period_quality(Tables(spark, path))


def dangling_references(spark: SparkSession, path: str) -> DataFrame:
    """Reads every table with its declared schema (a mismatching stored type fails)."""
    return Q.dangling_references(Tables(spark, path, check=True))


def approx_daily_sampled_listings(spark: SparkSession, path: str, rsd: float = 0.01) -> DataFrame:
    return Q.daily_sampled_listings(Tables(spark, path), rsd)


def approx_stockout_duration_quantiles(
    spark: SparkSession, path: str, to: datetime = datetime(2024, 4, 29), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of episode hours per store (rank error ~1/accuracy)."""
    ep = K.stockout_episodes(Tables(spark, path), to)
    qs = [0.5, 0.9]
    per = ep.groupBy("store_id").agg(F.percentile_approx("hours", qs, accuracy).alias("v"))
    return per.select("store_id", F.posexplode("v").alias("i", "hours")).select(
        "store_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "hours"
    )


def stock_log_merge(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Merge the stock log into a keyed history table, twice, and return the table.

    The second run finds nothing new and leaves the table unchanged, which is the
    property a scheduler relies on when it retries a run.
    """
    t = Tables(spark, path)
    location = history or new_output_dir(spark, "stock_log_history")
    merge_into_history(spark, location, t.stock_log, "log_id")
    merge_into_history(spark, location, t.stock_log, "log_id")
    return read_history(spark, location, STOCK_LOG)
