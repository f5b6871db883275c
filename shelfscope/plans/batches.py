"""Stock batch queries and the intake job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import BATCH_STATUSES, GTD_PATTERN
from shelfscope.operators import batches as B
from shelfscope.sources.sinks import new_output_dir, write_table
from shelfscope.sources.tables import Tables


def clean_batches(spark: SparkSession, path: str) -> DataFrame:
    return B.clean_batches(Tables(spark, path).raw_batches)


def validate_batches(spark: SparkSession, path: str, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN) -> DataFrame:
    return B.validate_batches(Tables(spark, path), statuses, pattern)


def check_customs_codes(spark: SparkSession, path: str, pattern: str = GTD_PATTERN) -> DataFrame:
    return B.check_customs_codes(Tables(spark, path), pattern)


def batch_lookup_lists(spark: SparkSession, path: str) -> DataFrame:
    return B.batch_lookup_lists(Tables(spark, path))


def stock_batch_intake(spark: SparkSession, path: str, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN) -> DataFrame:
    return B.batch_intake(Tables(spark, path), statuses, pattern)


def load_batches(t: Tables, raw: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split forms into typed valid batches and untouched invalid rows with their errors."""
    distinct = B.distinct_batches(raw)
    valid_ids = verdicts.filter("valid").select("batch_id")
    loaded = B.clean_batches(raw).join(valid_ids, "batch_id", "left_semi")
    quarantined = distinct.join(verdicts.filter(~F.col("valid")).select("batch_id", "errors"), "batch_id")
    return loaded, quarantined


def run_stock_batch_intake(
    spark: SparkSession, path: str, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN, output: str | None = None
) -> dict[str, str]:
    """Batch job: typed valid batches to one table, invalid forms with reasons to quarantine."""
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "stock_batch_intake")
    verdict_at = write_table(B.batch_intake(t, statuses, pattern), f"{out}/verdicts")
    loaded, quarantined = load_batches(t, t.raw_batches, spark.read.parquet(verdict_at))
    return {
        "verdicts": verdict_at,
        "batches": write_table(loaded, f"{out}/batches"),
        "quarantine": write_table(quarantined, f"{out}/quarantine"),
    }


def taken_in_batches(spark: SparkSession, path: str) -> DataFrame:
    """The verdicts that the intake job wrote, with valid batches and the quarantine beside them."""
    return spark.read.parquet(run_stock_batch_intake(spark, path)["verdicts"])
