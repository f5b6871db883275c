"""Weekly purchase correction: supply rate, availability, write-off gate and shelf-life cap."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import PROCUREMENT_DAY_OFFSET, Period, as_date
from shelfscope.functions.numeric import cap
from shelfscope.functions.timecols import date_lit
from shelfscope.operators.stock import stock_availability
from shelfscope.sources.sinks import materialize
from shelfscope.sources.tables import Tables

# Shelf-life unit codes: 8 years, 9 months, 10 and 12 days, 11 hours; others are unknown.
UNKNOWN_SHELF_LIFE_DAYS = 9999.0
# Cap on the correction by 0.8 x shelf life in days: under 3, under 15, under 30, otherwise.
SHELF_LIFE_SHARE = 0.8
CAP_BANDS = ((3.0, 2.0), (15.0, 2.5), (30.0, 3.0))
CAP_OTHERWISE = 3.5
# Write-off gate: correct when pwo <= 10, or pwo <= 15 with rpr >= 200.
PWO_LOW, PWO_HIGH, RPR_MIN = 10.0, 15.0, 200.0
# A factor this close to 1 leaves purchases as they are.
SAME_FACTOR = 1e-9


def procurement_period(as_of: date, offset: timedelta = PROCUREMENT_DAY_OFFSET) -> Period:
    """The week ``[as_of - 7 days - offset, as_of - offset)`` of a weekly run."""
    midnight = datetime(as_of.year, as_of.month, as_of.day)
    return Period(midnight - timedelta(days=7) - offset, midnight - offset)


def week_rows(t: Tables, as_of: date) -> DataFrame:
    """The weekly_metrics rows of the week starting 7 days before ``as_of``, each once."""
    wm = t.weekly_metrics
    return wm.filter(wm.week_start == date_lit(as_of - timedelta(days=7))).dropDuplicates(["product_id", "week_start"])


def supply_fill_rate(t: Tables, as_of: date) -> DataFrame:
    """Delivered as a percent of ordered, per product with at least one supply line."""
    lines = week_rows(t, as_of).select("product_id", F.explode("supply").alias("l"))
    ordered = F.when(
        F.col("l.nominal").isNull() | F.col("l.package_count").isNull(), F.col("l.count_original")
    ).otherwise(F.col("l.nominal") * F.col("l.package_count"))
    sums = lines.groupBy("product_id").agg(F.sum("l.fact").alias("fact"), F.sum(ordered).alias("ordered"))
    supply = F.when(F.col("ordered") != 0, F.lit(100.0) * F.col("fact") / F.col("ordered"))
    return sums.select("product_id", supply.alias("supply"))


def shelf_life_days(t: Tables) -> DataFrame:
    """Each product's shelf life in days; an unknown or missing unit gives 9999."""
    p = t.products
    v, unit = p.shelf_life, p.shelf_life_unit
    days = (
        F.when(unit == 8, F.lit(365.0) * v)
        .when(unit == 9, F.lit(365.0 / 12.0) * v)
        .when(unit.isin(10, 12), v)
        .when(unit == 11, v / F.lit(24.0))
        .otherwise(F.lit(UNKNOWN_SHELF_LIFE_DAYS))
    )
    return p.select("product_id", days.alias("shelf_life_days"))


def procurement_inputs(t: Tables, as_of: date | str) -> DataFrame:
    """Per product of the week: supply (100 when missing), rpr, psb, pwo and shelf life."""
    as_of = as_date(as_of)

    def build() -> DataFrame:
        week = week_rows(t, as_of).select("product_id", "rpr", "pwo")
        psb = stock_availability(t, procurement_period(as_of)).select("product_id", "psb")
        return (
            week.join(supply_fill_rate(t, as_of), "product_id", "left")
            .join(psb, "product_id", "left")
            .join(shelf_life_days(t), "product_id", "left")
            .select(
                "product_id",
                F.coalesce(F.col("supply"), F.lit(100.0)).alias("supply"),
                "rpr",
                "psb",
                "pwo",
                "shelf_life_days",
            )
        )

    return t.memo(("procurement_inputs", as_of), build)


def availability_estimate_col():
    supply, psb = F.col("supply"), F.col("psb")
    return F.when((supply == 0) | (psb == 0), F.lit(100.0)).otherwise(F.lit(100.0) * psb / supply)


def raw_correction_col():
    pwo, rpr = F.col("pwo"), F.col("rpr")
    gate = (pwo <= PWO_LOW) | ((pwo <= PWO_HIGH) & (rpr >= RPR_MIN))
    return F.when(gate, F.lit(100.0) / F.col("estimate")).otherwise(F.lit(1.0))


def correction_cap_col():
    d = F.lit(SHELF_LIFE_SHARE) * F.col("shelf_life_days")
    expr = None
    for bound, value in CAP_BANDS:
        expr = F.when(d < bound, F.lit(value)) if expr is None else expr.when(d < bound, F.lit(value))
    return expr.otherwise(F.lit(CAP_OTHERWISE))


def correction_frame(t: Tables, as_of: date | str) -> DataFrame:
    """Inputs with estimate, k_raw, cap and k per product."""
    x = procurement_inputs(t, as_of)
    x = x.withColumn("estimate", availability_estimate_col())
    x = x.withColumn("k_raw", raw_correction_col())
    x = x.withColumn("cap", correction_cap_col())
    return x.withColumn("k", cap(F.col("k_raw"), F.col("cap")))


def availability_estimate(t: Tables, as_of) -> DataFrame:
    return correction_frame(t, as_of).select("product_id", "estimate")


def raw_correction(t: Tables, as_of) -> DataFrame:
    return correction_frame(t, as_of).select("product_id", "k_raw")


def statement_col():
    """The stored-update statement carrying ``k``; ``k`` printed with six decimals."""
    k_text = F.col("k").cast("decimal(38,6)").cast("string")
    return F.when(
        F.col("k").isNotNull(),
        F.concat(
            F.lit("update hub_products set correction_coef = "),
            k_text,
            F.lit(" where product_id = "),
            F.col("product_id").cast("string"),
            F.lit(";"),
        ),
    )


def procurement_correction(t: Tables, as_of) -> DataFrame:
    """Weekly correction factor ``k`` per product, capped by shelf life, with its statement."""
    return correction_frame(t, as_of).select("product_id", "k", statement_col().alias("request"))


def correction_statements(t: Tables, as_of) -> DataFrame:
    return procurement_correction(t, as_of).filter(F.col("k").isNotNull()).select("product_id", "request")


def apply_corrections(hub_products: DataFrame, corrections: DataFrame) -> DataFrame:
    """New hub_products snapshot: each product's non-null ``k`` on all its hub rows."""
    from shelfscope.operators.snapshots import keyed_update

    k = corrections.filter(F.col("k").isNotNull()).select("product_id", F.col("k").alias("correction_coef"))
    return keyed_update(hub_products, k, ["product_id"])


def correction_history(t: Tables, as_ofs, psb: DataFrame | None = None) -> DataFrame:
    """Correction factor per (week, product) for many weekly runs in one plan.

    ``psb`` is the availability per (``pid``, product) if known, with ``pid`` the run's place in ``as_ofs``.
    """
    from shelfscope.operators.trend import multi_period_psb

    as_ofs = [as_date(a) for a in as_ofs]
    weeks = t.spark.createDataFrame(
        [(i, a - timedelta(days=7)) for i, a in enumerate(as_ofs)], "pid int, week_start date"
    )
    wm = t.weekly_metrics.dropDuplicates(["product_id", "week_start"]).join(F.broadcast(weeks), "week_start")
    lines = wm.select("pid", "product_id", F.explode("supply").alias("l"))
    ordered = F.when(
        F.col("l.nominal").isNull() | F.col("l.package_count").isNull(), F.col("l.count_original")
    ).otherwise(F.col("l.nominal") * F.col("l.package_count"))
    sums = lines.groupBy("pid", "product_id").agg(F.sum("l.fact").alias("fact"), F.sum(ordered).alias("ordered"))
    supply = sums.select("pid", "product_id", F.when(F.col("ordered") != 0, F.lit(100.0) * F.col("fact") / F.col("ordered")).alias("supply"))
    if psb is None:
        psb = multi_period_psb(t, [procurement_period(a) for a in as_ofs])
    psb = psb.select("pid", "product_id", "psb")
    x = (
        wm.select("pid", "week_start", "product_id", "rpr", "pwo")
        .join(supply, ["pid", "product_id"], "left")
        .join(psb, ["pid", "product_id"], "left")
        .join(shelf_life_days(t), "product_id", "left")
        .withColumn("supply", F.coalesce(F.col("supply"), F.lit(100.0)))
    )
    x = x.withColumn("estimate", availability_estimate_col()).withColumn("k_raw", raw_correction_col())
    x = x.withColumn("cap", correction_cap_col()).withColumn("k", cap(F.col("k_raw"), F.col("cap")))
    return x.select("week_start", "product_id", "k")


def correction_effect(t: Tables, as_ofs) -> DataFrame:
    """Availability, sale share and write-offs in the weeks before and after each weekly correction.

    ``as_ofs`` are consecutive Mondays. Products are grouped by what the factor did to their purchases.
    A mean of write-offs covers the products that report them in both weeks.
    """
    from shelfscope.operators.trend import multi_period_psb, multi_period_sale_availability

    as_ofs = [as_date(a) for a in as_ofs]
    weeks = [*as_ofs, as_ofs[-1] + timedelta(days=7)]
    periods = [procurement_period(a) for a in weeks]
    shares = multi_period_sale_availability(t, periods).select("pid", "product_id", "pv_ab")
    measured = multi_period_psb(t, periods).select("pid", "product_id", "psb").join(shares, ["pid", "product_id"])
    measured = materialize(t.spark, measured, "weekly_measures")
    labels = F.broadcast(t.spark.createDataFrame([(i, a - timedelta(days=7)) for i, a in enumerate(weeks)], "pid int, week_start date"))
    written_off = t.weekly_metrics.dropDuplicates(["product_id", "week_start"]).select("week_start", "product_id", "pwo")
    week = measured.join(labels, "pid").join(written_off, ["week_start", "product_id"], "left").drop("pid")
    after = week.select(F.date_sub("week_start", 7).alias("week_start"), "product_id", *[F.col(c).alias(f"{c}_after") for c in ("psb", "pv_ab", "pwo")])
    k = correction_history(t, as_ofs, measured).filter(F.col("k").isNotNull())
    change = F.when(F.abs(F.col("k") - 1) <= SAME_FACTOR, "KEPT").when(F.col("k") > 1, "RAISED").otherwise("LOWERED")
    x = k.withColumn("change", change).join(week, ["week_start", "product_id"]).join(after, ["week_start", "product_id"])
    both = F.col("pwo").isNotNull() & F.col("pwo_after").isNotNull()
    return x.groupBy("week_start", "change").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("psb").alias("psb_before"), F.avg("psb_after").alias("psb_after"),
        F.avg("pv_ab").alias("pv_ab_before"), F.avg("pv_ab_after").alias("pv_ab_after"),
        F.avg(F.when(both, F.col("pwo"))).alias("pwo_before"), F.avg(F.when(both, F.col("pwo_after"))).alias("pwo_after"),
    )
