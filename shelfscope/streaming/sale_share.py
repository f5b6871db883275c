"""Streaming daily on-sale shares per listing pair from 15-minute snapshots.

Repeated snapshots are dropped within the watermark; snapshots are counted per event-time
day window and each day is emitted once the watermark passes its end (append mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import SNAPSHOT_SLOT_SECONDS
from shelfscope.functions.numeric import is_true, round_ratio_units
from shelfscope.functions.timecols import day_of_event, event_time
from shelfscope.schemas import SALE_SAMPLES
from shelfscope.sources.tables import Tables
from shelfscope.streaming.sinks import batch_writer, file_stream

DAY_US = 86_400 * 1_000_000


def start_sale_shares(
    spark: SparkSession, t: Tables, source: str, output: str, checkpoint: str, delay: str = "2 days", files_per_batch=None
):
    s = file_stream(spark, source, SALE_SAMPLES, files_per_batch)
    s = s.withColumn("event_ts", event_time(F.col("ts"))).withWatermark("event_ts", delay)
    s = s.dropDuplicatesWithinWatermark(["item_id", "ts", "ab", "instant"])
    listings = t.store_items.select("item_id", "product_id", "store_id").join(
        t.products.select("product_id"), "product_id", "left_semi"
    )
    x = s.join(listings, "item_id")
    counts = x.groupBy(F.window("event_ts", "1 day").alias("w"), "product_id", "store_id").agg(
        F.count_if(is_true(F.col("ab"))).alias("n_ab"), F.count_if(is_true(F.col("instant"))).alias("n_instant")
    )
    factor = F.lit(100 * SNAPSHOT_SLOT_SECONDS * 1_000_000).cast("decimal(38,0)")
    day = F.lit(DAY_US).cast("decimal(38,0)")
    out = counts.select(
        day_of_event(F.col("w.start")).alias("day"),
        "product_id",
        "store_id",
        (round_ratio_units(F.col("n_ab").cast("decimal(38,0)") * factor, day, 2) / F.lit(100.0)).alias("ab_pct"),
        (round_ratio_units(F.col("n_instant").cast("decimal(38,0)") * factor, day, 2) / F.lit(100.0)).alias("instant_pct"),
    )
    return (
        out.writeStream.outputMode("append")
        .foreachBatch(batch_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def sale_share_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("micro_batch")
