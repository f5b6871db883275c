"""Chance of a joint store-and-hub outage next week per assortment pair.

Each earlier week gives every pair an outcome: did it have any joint outage time. The
forecast is that frequency smoothed towards the product's rate across its stores, which
is itself smoothed towards the network rate (beta-binomial shrinkage with ``prior``
pseudo-weeks at each level), so a pair with little history leans on its product and a
product with little history on the network. The pair's mean on-sale share over the same
weeks is reported beside it as context.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import Period
from shelfscope.operators.trend import multi_period_outages, multi_period_pair_sale_micros
from shelfscope.sources.tables import Tables


def weekly_outcomes(t: Tables, week_starts: Sequence[date]) -> DataFrame:
    """Per (week, assortment pair): whether it had joint outage time, and its sale share."""
    periods = [Period.of(w, w + timedelta(days=7)) for w in week_starts]
    labels = t.spark.createDataFrame([(i, w) for i, w in enumerate(week_starts)], "pid int, week_start date")
    out = multi_period_outages(t, periods).join(F.broadcast(labels), "pid").select(
        "week_start", "product_id", "store_id", (F.col("joint_us") > 0).cast("int").alias("joint_out")
    )
    shares = multi_period_pair_sale_micros(t, periods).join(F.broadcast(labels), "pid").select(
        "week_start", "product_id", "store_id", (F.lit(100.0) * F.col("us") / F.col("t_us")).alias("pct")
    )
    return out.join(shares, ["week_start", "product_id", "store_id"], "left")


def stockout_risk(outcomes: DataFrame, target_week: date, prior: float = 2.0) -> DataFrame:
    """Forecast for ``target_week`` from outcomes of the weeks before it."""
    hist = outcomes.filter(F.col("week_start") < F.lit(target_week))
    pair = hist.groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("joint_out").alias("out_weeks"), F.avg("pct").alias("mean_sale_pct")
    )
    product = hist.groupBy("product_id").agg(F.count(F.lit(1)).alias("p_weeks"), F.sum("joint_out").alias("p_out"))
    network = hist.agg((F.sum("joint_out") / F.count(F.lit(1))).alias("base_rate"))
    x = pair.join(product, "product_id").crossJoin(F.broadcast(network))
    m = F.lit(prior)
    product_rate = (F.col("p_out") + m * F.col("base_rate")) / (F.col("p_weeks") + m)
    risk = (F.col("out_weeks") + m * product_rate) / (F.col("weeks") + m)
    return x.select(
        F.lit(target_week).cast("date").alias("week_start"),
        "product_id",
        "store_id",
        risk.alias("joint_outage_risk"),
        F.col("weeks").cast("long").alias("weeks_observed"),
        F.col("out_weeks").cast("long").alias("weeks_with_joint_outage"),
        "mean_sale_pct",
    )


def brier_score(forecast: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean squared error of the forecast against the target week's outcomes, with the
    score of a constant one-half forecast as a yardstick."""
    wk = outcomes.select("week_start", "product_id", "store_id", "joint_out")
    x = forecast.join(wk, ["week_start", "product_id", "store_id"])
    return x.agg(
        F.avg((F.col("joint_outage_risk") - F.col("joint_out")) ** 2).alias("model"),
        F.avg((F.lit(0.5) - F.col("joint_out")) ** 2).alias("coin"),
        F.count(F.lit(1)).alias("pairs"),
    )
