"""Period reports as named relations for Spark SQL.

A report for a period is a relation like a table function: ``register_period_views``
computes the stock and on-sale reports for one period and registers them, with the
input tables, as temporary views, so analysts can join them in ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.config import DEFAULT_PERIOD, Period
from shelfscope.operators import sale, stock
from shelfscope.schemas import TABLES
from shelfscope.sources.tables import Tables


def register_period_views(spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD, prefix: str = "") -> list[str]:
    """Register the input tables and the period's ``stock_availability`` and
    ``sale_availability`` reports as temporary views; returns the view names."""
    t = Tables(spark, path)
    names = []
    for name in TABLES:
        getattr(t, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    stock.stock_availability(t, period).createOrReplaceTempView(prefix + "stock_availability")
    sale.sale_availability(t, period).createOrReplaceTempView(prefix + "sale_availability")
    return names + [prefix + "stock_availability", prefix + "sale_availability"]


def availability_overview(spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Stock and on-sale availability of each assortment product side by side, in SQL."""
    register_period_views(spark, path, period, prefix="av_")
    return spark.sql(
        """
        SELECT s.product_id, s.name, s.psb, v.pv_ab, v.pv
        FROM av_stock_availability s
        LEFT JOIN av_sale_availability v ON v.product_id = s.product_id
        """
    )
