"""Stock planning queries: orders served from batches, days of cover, booked against logged stock."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscope.config import as_date
from shelfscope.operators import demand as D
from shelfscope.operators import inventory as I
from shelfscope.sources.sinks import stored
from shelfscope.sources.tables import Tables

DATA_END = datetime(2024, 4, 29)


def allocate_batches(spark: SparkSession, path: str, at: datetime = DATA_END) -> DataFrame:
    """Assign stock batches to the lines of orders that hold stock, and write the allocations as a table."""
    return stored(I.allocate_batches(Tables(spark, path), at), "allocate_batches")


def stock_cover_days(spark: SparkSession, path: str, at: datetime = DATA_END, days: int = 28) -> DataFrame:
    return I.stock_cover_days(Tables(spark, path), at, days)


def stock_reconciliation(spark: SparkSession, path: str, at: datetime = DATA_END) -> DataFrame:
    return I.stock_reconciliation(Tables(spark, path), at)


def expected_write_offs(spark: SparkSession, path: str, at: datetime = DATA_END, days: int = 28) -> DataFrame:
    """Per batch in stock, the amount that will expire before it is used, at the use of the last ``days`` days."""
    return I.expected_write_offs(Tables(spark, path), at, days)


def demand_forecast(spark: SparkSession, path: str, week: date = DATA_END.date()) -> DataFrame:
    """Each assortment pair's use in ``week`` and, as a test, in the week before it beside what was used.

    The mean errors of the test week, and those of expecting the use of one week earlier again, are
    written as a table.
    """
    forecast = stored(D.demand_forecast(Tables(spark, path), as_date(week)), "demand_forecast")
    stored(D.forecast_errors(forecast), "demand_forecast_errors")
    return forecast.drop("last_week")
