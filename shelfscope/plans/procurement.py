"""Procurement queries and the weekly correction job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_AS_OF, as_date
from shelfscope.operators import procurement as P
from shelfscope.sources.sinks import new_output_dir, write_table, write_text
from shelfscope.sources.tables import Tables


def supply_fill_rate(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.supply_fill_rate(Tables(spark, path), as_date(as_of))


def shelf_life_days(spark: SparkSession, path: str) -> DataFrame:
    return P.shelf_life_days(Tables(spark, path))


def procurement_inputs(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.procurement_inputs(Tables(spark, path), as_of)


def availability_estimate(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.availability_estimate(Tables(spark, path), as_of)


def raw_correction(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.raw_correction(Tables(spark, path), as_of)


def procurement_correction(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.procurement_correction(Tables(spark, path), as_of)


def correction_statements(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.correction_statements(Tables(spark, path), as_of)


def apply_corrections(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return P.apply_corrections(t.hub_products, P.procurement_correction(t, as_of))


def run_weekly_correction(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> dict[str, str]:
    """Weekly job: write the factors, the update statements and a corrected hub snapshot.

    The factors are written first and the other two outputs read them back, so the
    availability computation runs once and a lost executor re-reads a file instead of
    recomputing the week.
    """
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "weekly_correction")
    factors_at = write_table(P.procurement_correction(t, as_of), f"{out}/corrections")
    factors = spark.read.parquet(factors_at)
    statements = factors.filter(F.col("k").isNotNull()).select("request")
    text_at = write_text(statements, "request", f"{out}/statements")
    hub_at = write_table(P.apply_corrections(t.hub_products, factors), f"{out}/hub_products")
    return {"corrections": factors_at, "statements": text_at, "hub_products": hub_at}


def weekly_factors(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The correction factors that the weekly job wrote, with all its other outputs beside them."""
    return spark.read.parquet(run_weekly_correction(spark, path, as_of)["corrections"])


def weekly_statements(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The update statements that the weekly job wrote as text, each with its product."""
    lines = spark.read.text(run_weekly_correction(spark, path, as_of)["statements"])
    product = F.regexp_extract("value", r"product_id = (-?\d+);$", 1).cast("long")
    return lines.select(product.alias("product_id"), F.col("value").alias("request"))


def weekly_hub_products(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The new snapshot of the hub records that the weekly job wrote."""
    return spark.read.parquet(run_weekly_correction(spark, path, as_of)["hub_products"])
