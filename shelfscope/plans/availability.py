"""Availability queries over a folder of tables: each takes (spark, path) and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_PERIOD, Bounds, Period
from shelfscope.operators import assortment as A
from shelfscope.operators import sale as S
from shelfscope.operators import stock as K
from shelfscope.sources.sinks import new_output_dir, stored, write_table
from shelfscope.sources.tables import Tables


def _period(start, end) -> Period:
    """The period asked for; a bound left out is that of the default period."""
    return Period.of(DEFAULT_PERIOD.start if start is None else start, DEFAULT_PERIOD.end if end is None else end)


def active_assortment(spark: SparkSession, path: str) -> DataFrame:
    return A.active_assortment(Tables(spark, path))


def store_unit_threshold(spark: SparkSession, path: str) -> DataFrame:
    return A.store_unit_threshold(Tables(spark, path))


def hub_unit_threshold(spark: SparkSession, path: str) -> DataFrame:
    return A.hub_unit_threshold(Tables(spark, path))


def assortment_coverage(spark: SparkSession, path: str) -> DataFrame:
    return A.assortment_coverage(Tables(spark, path))


def stock_level_intervals(spark: SparkSession, path: str, to: datetime = DEFAULT_PERIOD.end) -> DataFrame:
    return K.stock_level_intervals(Tables(spark, path), to)


def store_stockouts(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.store_stockouts(Tables(spark, path), _period(start, end))


def hub_stockouts(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.hub_stockouts(Tables(spark, path), _period(start, end))


def stock_as_of(spark: SparkSession, path: str, at: datetime = DEFAULT_PERIOD.end) -> DataFrame:
    return K.stock_as_of(Tables(spark, path), at)


def fill_missing_stockouts(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.fill_missing_stockouts(Tables(spark, path), _period(start, end))


def clip_outage_intervals(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.clip_outage_intervals(Tables(spark, path), _period(start, end))


def joint_stockout_time(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.joint_stockout_time(Tables(spark, path), _period(start, end))


def stock_availability(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.stock_availability(Tables(spark, path), _period(start, end))


def stock_availability_corrected(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.stock_availability(Tables(spark, path), _period(start, end), corrected=True)


def store_availability(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.store_availability(Tables(spark, path), _period(start, end))


def hub_store_outage_split(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return K.hub_store_outage_split(Tables(spark, path), _period(start, end))


def top_joint_outage_products(spark: SparkSession, path: str, start=None, end=None, limit: int = 50) -> DataFrame:
    return K.top_joint_outage_products(Tables(spark, path), _period(start, end), limit)


def stockout_episodes(spark: SparkSession, path: str, to: datetime = datetime(2024, 4, 29)) -> DataFrame:
    return K.stockout_episodes(Tables(spark, path), to)


def sale_intervals(spark: SparkSession, path: str, start=DEFAULT_PERIOD.start, end=DEFAULT_PERIOD.end) -> DataFrame:
    """Eligible sale periods adjusted to [start, end); None as a bound switches its filter off."""
    return S.sale_interval_rows(Tables(spark, path), Bounds.of(start, end))


def store_sale_share(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return S.store_sale_share(Tables(spark, path), _period(start, end))


def snapshot_share(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return S.snapshot_share(Tables(spark, path), _period(start, end))


def network_snapshot_share(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return S.network_snapshot_share(Tables(spark, path), _period(start, end))


def sale_availability(spark: SparkSession, path: str, start=None, end=None, product_ids=None) -> DataFrame:
    return S.sale_availability(Tables(spark, path), _period(start, end), product_ids)


def sale_availability_corrected(spark: SparkSession, path: str, start=None, end=None, product_ids=None) -> DataFrame:
    return S.sale_availability(Tables(spark, path), _period(start, end), product_ids, corrected=True)


def approx_psb_quantiles(spark: SparkSession, path: str, start=None, end=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate psb quantiles across the assortment (rank error about 1/accuracy)."""
    psb = K.stock_availability(Tables(spark, path), _period(start, end))
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = psb.agg(F.percentile_approx("psb", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "psb")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "psb"
    )


def stock_availability_report(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The stock availability report, written as a table and read back."""
    return stored(stock_availability(spark, path, start, end), "stock_availability")


def sale_availability_report(spark: SparkSession, path: str, start=None, end=None, product_ids=None) -> DataFrame:
    """The on-sale availability report, written as a table and read back."""
    return stored(sale_availability(spark, path, start, end, product_ids), "sale_availability")


def run_availability_reports(spark: SparkSession, path: str, start=None, end=None, output: str | None = None) -> dict[str, str]:
    """Weekly job: write the stock and on-sale availability reports of a period as tables.

    The period is checked first (``from < to``), so an empty period fails before any work.
    """
    period = _period(start, end)
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "availability_reports")
    return {
        "stock_availability": write_table(K.stock_availability(t, period), f"{out}/stock_availability"),
        "sale_availability": write_table(S.sale_availability(t, period), f"{out}/sale_availability"),
    }
