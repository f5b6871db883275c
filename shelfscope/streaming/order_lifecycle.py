"""Streaming order lifecycle: commands applied per order in event-time order as they arrive.

Two streams run one after the other. The first decides which commands are late: made earlier than
the latest command that arrived before it, less ``delay``. That latest time is carried from one
micro-batch to the next, so the verdict doesn't depend on how arrivals are split, as long as no
micro-batch holds arrivals from before an earlier one. The second buffers the others in each
order's state until Spark's watermark passes them, then applies them in (ts, command_id) order with
the same rules as the batch replay. State and progress live in the checkpoints, so a restarted
job neither loses nor re-applies a command, and repeated command ids are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfscope.config import ITEM_ACTION, RESERVATION_HOURS, TRANSITIONS
from shelfscope.functions.timecols import event_time, from_micros, to_micros
from shelfscope.operators.orders import is_blocked
from shelfscope.operators.replay import position
from shelfscope.operators.sequence import large_key_cuts, running_max_before
from shelfscope.schemas import ORDER_COMMANDS
from shelfscope.session import ship_package
from shelfscope.sources.history import frozen_copy
from shelfscope.streaming.sinks import batch_writer, file_stream, latest_by_key

LEGAL = {(action, src): dst for action, src, dst in TRANSITIONS}
HOUR_US = RESERVATION_HOURS * 3_600_000_000

OUTPUT = StructType(
    [
        StructField("order_id", LongType()),
        StructField("status", StringType()),
        StructField("status_updated_us", LongType()),
        StructField("reserved_until_us", LongType()),
        StructField("n_accepted", LongType()),
        StructField("n_rejected", LongType()),
        StructField("n_pending", LongType()),
    ]
)
STATE = StructType([StructField("blob", StringType())])
#: Commands reach an order's Python function as JSON, and its updates come back so: pandas converts
#: each column of each order apart, which would take most of the stream's time.
ROW = StructType([StructField("row", StringType())])


def apply_command(s: dict, ts: int, action: str, item_id, item_nonzero) -> None:
    """Apply one command to an order's state dict in place."""
    action = (action or "").strip().lower()
    if action == ITEM_ACTION:
        s["acc"] += 1
        if item_id is not None:
            s["items"][item_id] = bool(item_nonzero)
        if s["status"] == "RESERVED" and s["deadline"] is not None:
            s["deadline"] = ts + HOUR_US
        return
    target = LEGAL.get((action, s["status"]))
    if target is None or (action == "cancel" and s["blocked"]):
        s["rej"] += 1
        return
    s["acc"] += 1
    holds_nonzero = any(s["items"].values())
    if action == "reserve":
        s["items"] = {k: v for k, v in s["items"].items() if v}
        s["deadline"] = ts + HOUR_US
    elif action == "release":
        s["deadline"] = None
    elif action == "confirm" and s["status"] == "RESERVED" and holds_nonzero and s["deadline"] is not None:
        s["deadline"] = ts + HOUR_US
    if action in ("pay", "cancel", "delete"):
        s["blocked"] = False
    s["status"] = target
    s["updated"] = ts


def take_in(frames: Iterator[pd.DataFrame], state: GroupState) -> tuple[dict | None, list]:
    """The order's state with new commands buffered, and those that the watermark has passed, in order."""
    rows = [json.loads(r) for pdf in frames for r in pdf["row"]]
    if state.exists:
        s = json.loads(state.get[0])
    elif rows:
        r0 = rows[0]
        s = {
            "status": r0["status"],
            "updated": r0["status_updated_us"],
            "deadline": r0["reserved_until_us"],
            "blocked": bool(r0["blocked"]),
            "items": json.loads(r0["items_json"] or "{}"),
            "acc": 0,
            "rej": 0,
            "pending": [],
        }
    else:
        return None, []
    seen = {p[1] for p in s["pending"]}
    for r in rows:
        if r["command_id"] not in seen:
            seen.add(r["command_id"])
            s["pending"].append([r["ts_us"], r["command_id"], r["action"], r["item_id"], r["item_nonzero"]])
    watermark_us = state.getCurrentWatermarkMs() * 1000
    ready = sorted(p for p in s["pending"] if p[0] <= watermark_us)
    s["pending"] = [p for p in s["pending"] if p[0] > watermark_us]
    return s, ready


def update_row(**columns) -> pd.DataFrame:
    """An order's update as its function returns it."""
    return pd.DataFrame({"row": [json.dumps(columns)]})


def advance_order(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Buffer new commands, apply those the watermark has passed, emit the order's state."""
    s, ready = take_in(frames, state)
    if s is None:
        return
    for ts, _, action, item_id, nonzero in ready:
        apply_command(s, ts, action, item_id, nonzero)
    if s["pending"]:
        state.setTimeoutTimestamp(min(p[0] for p in s["pending"]) // 1000 + 1)
    state.update((json.dumps(s),))
    yield update_row(
        order_id=int(key[0]),
        status=s["status"],
        status_updated_us=s["updated"],
        reserved_until_us=s["deadline"],
        n_accepted=s["acc"],
        n_rejected=s["rej"],
        n_pending=len(s["pending"]),
    )


def order_start_states(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stored order fields a stream starts from, with the non-zero-ness of each line."""
    lines = items.groupBy("order_id").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("item_id").cast("string"), F.col("amount") != 0)))).alias("items_json")
    )
    return orders.join(lines, "order_id", "left").select(
        "order_id",
        "status",
        to_micros(F.col("status_updated_at")).alias("status_updated_us"),
        to_micros(F.col("reserved_until")).alias("reserved_until_us"),
        is_blocked(F.col("deliveries")).alias("blocked"),
        "items_json",
    )


def start_punctual_commands(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay: str = "24 hours",
    files_per_batch: int | None = None,
    rows_per_task: int = 2_000_000,
):
    """Copy the commands under ``source`` that are not late to ``output``; returns the StreamingQuery."""
    delay_us = int(pd.Timedelta(delay) / pd.Timedelta(microseconds=1))
    base = output.rstrip("/")

    def write(df: DataFrame, batch_id: int) -> None:
        latest_so_far = F.max("ts_us").alias("ts_us")
        past = 0
        if batch_id > 0:
            past = spark.read.schema("ts_us long, batch long").parquet(f"{base}/latest/*").filter(F.col("batch") < batch_id).agg(latest_so_far).first()[0]
        arrivals = df.withColumns(
            {"stream": F.lit(0), "arrival": position(F.col("received_at"), F.col("command_id")), "ts_us": to_micros(F.col("ts"))}
        )
        cuts = large_key_cuts(arrivals, ["stream"], "arrival", rows_per_task)
        x = running_max_before(arrivals, ["stream"], "arrival", "ts_us", cuts)
        latest = F.greatest("max_before_ts_us", F.lit(past))
        punctual = x.filter(latest.isNull() | (F.col("ts_us") >= latest - F.lit(delay_us)))
        punctual.select(*df.columns).write.mode("overwrite").parquet(f"{base}/commands/batch-{batch_id}")
        top = arrivals.agg(latest_so_far).withColumn("batch", F.lit(batch_id).cast("long"))
        top.write.mode("overwrite").parquet(f"{base}/latest/batch-{batch_id}")

    return (
        file_stream(spark, source, ORDER_COMMANDS, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_order_lifecycle(
    spark: SparkSession, source: str, orders: DataFrame, items: DataFrame, output: str, checkpoint: str, delay: str = "24 hours",
    advance=advance_order, columns: StructType = OUTPUT,
):
    """Apply the punctual commands under ``source`` to their orders; returns the StreamingQuery.

    ``advance`` takes one order's new commands and state, and gives ``update_row`` of ``columns``.
    """
    ship_package(spark)
    starts = frozen_copy(f"{output.rstrip('/')}-start", order_start_states(orders, items))
    # A second more than the delay: lateness is settled already, and the watermark counts in milliseconds.
    wait = pd.Timedelta(delay) + pd.Timedelta(seconds=1)
    cmds = file_stream(spark, source, ORDER_COMMANDS)
    cmds = cmds.withColumn("event_ts", event_time(F.col("ts"))).withWatermark("event_ts", f"{wait // pd.Timedelta(milliseconds=1)} milliseconds")
    cmds = cmds.dropDuplicatesWithinWatermark(["command_id"])
    cmds = cmds.select(
        "order_id",
        "command_id",
        "action",
        "event_ts",
        to_micros(F.col("ts")).alias("ts_us"),
        F.col("item.item_id").cast("string").alias("item_id"),
        F.coalesce(F.col("item.amount") != 0, F.lit(False)).alias("item_nonzero"),
    )
    cmds = cmds.join(starts, "order_id")
    known = F.struct(*[c for c in cmds.columns if c not in ("order_id", "event_ts")])
    updates = cmds.select("order_id", "event_ts", F.to_json(known, {"ignoreNullFields": "false"}).alias("row")).groupBy("order_id").applyInPandasWithState(
        advance, ROW, STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    updates = updates.select(F.from_json("row", columns).alias("row")).select("row.*")
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def order_lifecycle_table(spark: SparkSession, output: str) -> DataFrame:
    """Current state per order from the stream's updates."""
    latest = latest_by_key(spark, output, ["order_id"])
    return latest.select(
        "order_id",
        "status",
        from_micros(F.col("status_updated_us")).alias("status_updated_at"),
        from_micros(F.col("reserved_until_us")).alias("reserved_until"),
        "n_accepted",
        "n_rejected",
    )
