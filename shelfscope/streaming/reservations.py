"""Reserved orders whose deadline passes go back to draft, so that their goods don't stay blocked.

Commands are taken in as by the order lifecycle stream. Before a command is applied, a deadline at
or before it releases the order. Without a further command a timer does, once the watermark has
passed the deadline. Each update holds an order's state and the releases since the last one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfscope.functions.timecols import from_micros, ts_lit
from shelfscope.streaming.order_lifecycle import apply_command, take_in, update_row

UPDATES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("status", StringType()),
        StructField("status_updated_us", LongType()),
        StructField("reserved_until_us", LongType()),
        StructField("released_us", ArrayType(LongType())),
        StructField("reserved_us", ArrayType(LongType())),
    ]
)


def releasing(at_us: int):
    """The state function that releases expired reservations; timers act on deadlines up to ``at_us``."""

    def advance(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        s, ready = take_in(frames, state)
        if s is None:
            return
        released = []

        def release_by(limit: int) -> None:
            if s["status"] == "RESERVED" and s["deadline"] is not None and s["deadline"] <= limit:
                released.append((s["deadline"], s["updated"]))
                apply_command(s, s["deadline"], "release", None, None)

        for ts, _, action, item_id, nonzero in ready:
            release_by(ts)
            apply_command(s, ts, action, item_id, nonzero)
        release_by(min(state.getCurrentWatermarkMs() * 1000, at_us))
        wake = [p[0] for p in s["pending"]]
        if s["status"] == "RESERVED" and s["deadline"] is not None and s["deadline"] <= at_us:
            wake.append(s["deadline"])
        if wake:
            state.setTimeoutTimestamp(min(wake) // 1000 + 1)
        state.update((json.dumps(s),))
        times = [[r[i] for r in released] for i in (0, 1)]
        row = (int(key[0]), s["status"], s["updated"], s["deadline"], *times)
        yield update_row(**dict(zip(UPDATES.fieldNames(), row, strict=True)))

    return advance


def released_reservations(spark: SparkSession, output: str, orders: DataFrame, at: datetime) -> DataFrame:
    """One row per release: those of the stream, and stored reservations that expired by ``at`` without any command."""
    updates = spark.read.parquet(output)
    streamed = updates.select("order_id", F.explode(F.arrays_zip("released_us", "reserved_us")).alias("r")).select(
        "order_id", from_micros(F.col("r.released_us")).alias("released_at"), from_micros(F.col("r.reserved_us")).alias("reserved_at")
    )
    expired = orders.filter((F.col("status") == "RESERVED") & (F.col("reserved_until") <= ts_lit(at)))
    untouched = expired.join(updates.select("order_id"), "order_id", "left_anti")
    return streamed.unionByName(untouched.select("order_id", F.col("reserved_until").alias("released_at"), F.col("status_updated_at").alias("reserved_at")))
