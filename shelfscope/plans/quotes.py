"""Quote queries and the export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import QUOTE_BASE_URL, QUOTE_TZ
from shelfscope.operators import quotes as Q
from shelfscope.sources.sinks import new_output_dir, write_table
from shelfscope.sources.tables import Tables

LINE_COLUMNS = ["order_id", "line_no", "item_id", "code", "title", "amount", "price", "total", "vat", "expiry"]


def quote_lines(spark: SparkSession, path: str, tz: str = QUOTE_TZ) -> DataFrame:
    return Q.quote_lines(Tables(spark, path), tz).select(*LINE_COLUMNS)


def quote_totals(spark: SparkSession, path: str) -> DataFrame:
    return Q.quote_totals(Tables(spark, path))


def quote_headers(spark: SparkSession, path: str, base_url: str = QUOTE_BASE_URL, seller: str = "") -> DataFrame:
    return Q.quote_headers(Tables(spark, path), base_url, seller)


def quote_pages(spark: SparkSession, path: str) -> DataFrame:
    return Q.quote_pages(Q.quote_lines(Tables(spark, path)))


def order_value_by_vat_rate(spark: SparkSession, path: str) -> DataFrame:
    return Q.order_value_by_vat_rate(Tables(spark, path))


def export_quotes(spark: SparkSession, path: str, order_ids=None, tz: str = QUOTE_TZ) -> DataFrame:
    return Q.export_lines(Tables(spark, path), order_ids, tz)


def run_export_quotes(
    spark: SparkSession,
    path: str,
    order_ids=None,
    tz: str = QUOTE_TZ,
    base_url: str = QUOTE_BASE_URL,
    seller: str = "",
    fmt: str = "parquet",
    output: str | None = None,
) -> dict[str, str]:
    """Write printable quotes: lines grouped by order and sorted by line, totals, headings.

    Lines are hash-partitioned by order and sorted inside each partition, so every order's
    lines sit together in one file in print order without a global sort.
    """
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "export_quotes")
    lines = Q.export_lines(t, order_ids, tz).repartition("order_id").sortWithinPartitions("order_id", "line_no")
    totals = Q.quote_totals(t)
    headers = Q.quote_headers(t, base_url, seller)
    if order_ids is not None:
        wanted = F.col("order_id").isin(list(order_ids))
        totals, headers = totals.filter(wanted), headers.filter(wanted)
    return {
        "lines": write_table(lines, f"{out}/lines", fmt),
        "totals": write_table(totals, f"{out}/totals", fmt),
        "headers": write_table(headers, f"{out}/headers", fmt),
    }


def exported_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The lines that the quote export wrote, with totals and headings beside them."""
    return spark.read.parquet(run_export_quotes(spark, path)["lines"])
