"""Streaming current stock level per series as stock log rows arrive.

A streaming aggregation keeps, per series, the row with the highest log_id seen so far;
``max_by`` ignores repeats and arrival order, so the state converges to the same answer
however the log is split into micro-batches. Each micro-batch's changed series are
written with their out-of-stock flag, computed against the thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.stock import HUB, STORE, _thresholds
from shelfscope.schemas import STOCK_LOG
from shelfscope.sources.tables import Tables
from shelfscope.streaming.sinks import file_stream, latest_by_key

KEYS = ["series", "product_id", "store_key"]


def series_map(t: Tables) -> tuple[DataFrame, DataFrame]:
    known = t.products.select("product_id")
    store = t.store_items.select("item_id", "product_id", "store_id").join(known, "product_id", "left_semi")
    hub = t.hub_products.select("hub_product_id", "product_id").join(known, "product_id", "left_semi")
    return store, hub


def start_stock_levels(spark: SparkSession, t: Tables, source: str, output: str, checkpoint: str, files_per_batch=None):
    log = file_stream(spark, source, STOCK_LOG, files_per_batch)
    store_map, hub_map = series_map(t)
    store = log.filter(F.col("item_id").isNotNull()).join(store_map, "item_id").select(
        F.lit(STORE).alias("series"), "product_id", F.col("store_id").alias("store_key"), "log_id", "ts", "level"
    )
    hub = log.filter(F.col("item_id").isNull() & F.col("hub_product_id").isNotNull()).join(hub_map, "hub_product_id").select(
        F.lit(HUB).alias("series"), "product_id", F.lit(-1).cast("long").alias("store_key"), "log_id", "ts", "level"
    )
    current = store.unionByName(hub).groupBy(*KEYS).agg(
        F.max_by(F.struct("log_id", "ts", "level"), F.col("log_id")).alias("r")
    ).select(*KEYS, "r.*")
    thresholds = _thresholds(t)

    def write(df: DataFrame, batch_id: int) -> None:
        flagged = df.join(thresholds, KEYS, "left").withColumn(
            "out_of_stock", F.col("level") < F.coalesce(F.col("threshold"), F.lit(1.0))
        ).drop("threshold")
        flagged.write.mode("overwrite").parquet(f"{output.rstrip('/')}/micro_batch={batch_id}")

    return (
        current.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stock_level_table(spark: SparkSession, output: str) -> DataFrame:
    latest = latest_by_key(spark, output, KEYS)
    return latest.select(
        "series",
        "product_id",
        F.when(F.col("series") == STORE, F.col("store_key")).alias("store_id"),
        "log_id",
        "ts",
        "level",
        "out_of_stock",
    )
