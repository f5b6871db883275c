"""Streaming jobs run over the tables of a folder until the available files are consumed.

Each call takes a fresh output folder with a ``checkpoint`` subfolder under the session's
checkpoint directory; running a job again with the same folders resumes from its
checkpoint instead of starting over.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.inventory import DATA_END
from shelfscope.sources.sinks import new_output_dir
from shelfscope.sources.tables import Tables, table_location
from shelfscope.streaming import batch_intake, order_lifecycle, reservations, sale_share, stock_level


def table_glob(path: str, name: str) -> str:
    """A glob matching one table's file(s), usable as a file stream source."""
    location = table_location(path, name)
    return location[:-1] + "[" + location[-1] + "]"


def stock_level_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stock_level_stream")
    q = stock_level.start_stock_levels(spark, Tables(spark, path), table_glob(path, "stock_log"), f"{out}/levels", f"{out}/checkpoint")
    q.awaitTermination()
    return stock_level.stock_level_table(spark, f"{out}/levels")


def batch_intake_stream(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "batch_intake_stream")
    q = batch_intake.start_batch_intake(spark, Tables(spark, path), table_glob(path, "raw_batches"), f"{out}/intake", f"{out}/checkpoint")
    q.awaitTermination()
    return batch_intake.intake_table(spark, f"{out}/intake")


def run_order_lifecycle(spark: SparkSession, path: str, source: str, output: str | None = None, delay: str = "24 hours") -> DataFrame:
    """Run the order lifecycle stream over command files under ``source`` to completion."""
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "order_lifecycle_stream")
    order_lifecycle.start_punctual_commands(spark, source, f"{out}/punctual", f"{out}/punctual-checkpoint", delay).awaitTermination()
    order_lifecycle.start_order_lifecycle(
        spark, f"{out}/punctual/commands/*", t.sales_orders, t.order_items, f"{out}/updates", f"{out}/checkpoint", delay
    ).awaitTermination()
    return order_lifecycle.order_lifecycle_table(spark, f"{out}/updates")


def run_reservation_releases(
    spark: SparkSession, path: str, source: str, output: str | None = None, delay: str = "24 hours", at: datetime = DATA_END
) -> DataFrame:
    """Return reserved orders to draft when their deadline passes, over command files under ``source``."""
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "reservation_releases")
    order_lifecycle.start_punctual_commands(spark, source, f"{out}/punctual", f"{out}/punctual-checkpoint", delay).awaitTermination()
    at_us = (at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    order_lifecycle.start_order_lifecycle(
        spark, f"{out}/punctual/commands/*", t.sales_orders, t.order_items, f"{out}/updates", f"{out}/checkpoint", delay,
        reservations.releasing(at_us), reservations.UPDATES,
    ).awaitTermination()
    return reservations.released_reservations(spark, f"{out}/updates", t.sales_orders, at)


def run_sale_shares(spark: SparkSession, path: str, source: str, output: str | None = None, delay: str = "2 days") -> DataFrame:
    """Run the daily sale share stream over snapshot files under ``source`` to completion."""
    out = output or new_output_dir(spark, "sale_share_stream")
    q = sale_share.start_sale_shares(spark, Tables(spark, path), source, f"{out}/shares", f"{out}/checkpoint", delay)
    q.awaitTermination()
    return sale_share.sale_share_table(spark, f"{out}/shares")
