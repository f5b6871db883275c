"""On-sale availability: sale periods cut to a period and 15-minute sale-mode snapshots.

Percentages that are rounded are computed from exact integer numerators (microseconds or
sample counts) with integer division, so ties round half away from zero exactly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import SNAPSHOT_SLOT_SECONDS, Bounds, Period
from shelfscope.functions.numeric import is_true, not_true, round_ratio_units
from shelfscope.functions.timecols import floor_hour_value, micros_between, ts_lit
from shelfscope.operators.assortment import active_assortment, active_stores, live_products, with_store_count
from shelfscope.sources.tables import Tables


def eligible_listings(t: Tables) -> DataFrame:
    """Listings whose sale periods count: live product, active listing not in sell-out,
    active store, and a provider that is an ACTIVE organization."""
    si = t.store_items
    o = t.organizations
    providers = o.filter(o.status == "ACTIVE").select(o.organization_id.alias("provider_id"))
    return (
        si.filter(is_true(si.is_active) & not_true(si.in_sellout))
        .join(live_products(t).select("product_id"), "product_id", "left_semi")
        .join(active_stores(t), "store_id", "left_semi")
        .join(providers, "provider_id", "left_semi")
        .select("item_id", "product_id", "store_id")
    )


def _bound(value: datetime | None) -> Column:
    return F.lit(None).cast("timestamp_ntz") if value is None else ts_lit(value)


def sale_intervals(t: Tables, period: Period | Bounds, corrected: bool = False) -> DataFrame:
    """Eligible sale periods adjusted to the period, with their length in seconds.

    Periods that began before ``from`` start at the hour of ``from``; open periods and
    periods running past ``to`` end at the hour of ``to``; only rows then inside the period
    remain, and negative lengths are kept. ``corrected`` instead clips each period to the
    period (an open end read as ``to``) and keeps only non-empty results.

    A missing bound cuts and filters nothing. Without ``to``, periods that began before ``from`` are
    not moved to it, so they are left out. ``corrected`` needs both bounds.
    """

    def build() -> DataFrame:
        start, end = _bound(period.start), _bound(period.end)
        sp = t.sale_periods.distinct().join(eligible_listings(t), "item_id")
        s, e = F.col("start_ts"), F.col("end_ts")
        if corrected:
            new_start = F.greatest(s, start)
            new_end = F.least(F.coalesce(e, end), end)
            keep = new_end > new_start
        else:
            h_from, h_to = (_bound(x and floor_hour_value(x)) for x in (period.start, period.end))
            starts_before = (s < start) & ((e.isNull() & (s < end)) | (e > end) | ((e > start) & (e < end)))
            new_start = F.when(starts_before, h_from).otherwise(s)
            new_end = F.when((s < end) & (e.isNull() | (e > end)), h_to).otherwise(e)
            keep = F.lit(True)
            if period.start is not None:
                keep = keep & (new_start >= start)
            if period.end is not None:
                keep = keep & (new_end <= end)
        x = sp.select(
            "item_id",
            "product_id",
            "store_id",
            s.alias("orig_start_ts"),
            e.alias("orig_end_ts"),
            new_start.alias("start_ts"),
            new_end.alias("end_ts"),
        ).filter(keep)
        return x.withColumn("micros", micros_between(F.col("start_ts"), F.col("end_ts")))

    return t.memo(("sale_intervals", period, corrected), build)


def sale_interval_rows(t: Tables, period: Period | Bounds) -> DataFrame:
    x = sale_intervals(t, period)
    return x.select(
        "item_id", "product_id", "store_id", "orig_start_ts", "orig_end_ts", "start_ts", "end_ts",
        (F.col("micros") / F.lit(1e6)).alias("seconds"),
    )


def _pair_sale_micros(t: Tables, period: Period, corrected: bool) -> DataFrame:
    sums = sale_intervals(t, period, corrected).groupBy("product_id", "store_id").agg(F.sum("micros").alias("us"))
    pairs = active_assortment(t).select("product_id", "name", "store_id")
    return pairs.join(sums, ["product_id", "store_id"], "left").withColumn(
        "us", F.coalesce(F.col("us"), F.lit(0)).cast("long")
    )


def store_sale_share(t: Tables, period: Period) -> DataFrame:
    """Percent of the period each assortment pair was on sale; 0 when never. Unrounded."""
    x = _pair_sale_micros(t, period, False)
    return x.select("product_id", "store_id", (F.lit(100.0) * F.col("us") / F.lit(float(period.micros))).alias("pct"))


def _snapshot_counts(t: Tables, period: Period) -> DataFrame:
    start, end = ts_lit(period.start), ts_lit(period.end)
    s = t.sale_samples
    samples = s.filter((s.ts >= start) & (s.ts < end)).distinct()
    listed = t.store_items.select("item_id", "product_id", "store_id").join(
        t.products.select("product_id"), "product_id", "left_semi"
    )
    return (
        samples.join(listed, "item_id")
        .groupBy("product_id", "store_id")
        .agg(F.count_if(is_true(F.col("ab"))).alias("n_ab"), F.count_if(is_true(F.col("instant"))).alias("n_instant"))
    )


def snapshot_cents(t: Tables, period: Period) -> DataFrame:
    """Per (product, store) with samples in the period: ab and instant shares in hundredths."""

    def build() -> DataFrame:
        # share = 100 * 900 s * count / T; in hundredths of a percent with T in microseconds.
        factor = F.lit(100 * SNAPSHOT_SLOT_SECONDS * 1_000_000).cast("decimal(38,0)")
        total = F.lit(period.micros).cast("decimal(38,0)")
        c = _snapshot_counts(t, period)
        return c.select(
            "product_id",
            "store_id",
            round_ratio_units(F.col("n_ab").cast("decimal(38,0)") * factor, total, 2).alias("ab_cents"),
            round_ratio_units(F.col("n_instant").cast("decimal(38,0)") * factor, total, 2).alias("instant_cents"),
        )

    return t.memo(("snapshot_cents", period), build)


def snapshot_share(t: Tables, period: Period) -> DataFrame:
    """Percent of the period each (product, store) was seen on sale per mode, rounded to 2 places."""
    c = snapshot_cents(t, period)
    return c.select(
        "product_id",
        "store_id",
        (F.col("ab_cents") / F.lit(100.0)).alias("ab_pct"),
        (F.col("instant_cents") / F.lit(100.0)).alias("instant_pct"),
        ((F.col("ab_cents") + F.col("instant_cents")) / F.lit(100.0)).alias("total_pct"),
    )


def _network_ab_cents(t: Tables, period: Period) -> DataFrame:
    return snapshot_cents(t, period).groupBy("product_id").agg(F.sum("ab_cents").alias("ab_cents_sum"))


def network_snapshot_share(t: Tables, period: Period) -> DataFrame:
    """Sum over stores of each product's rounded ``ab`` share, divided by the active store count."""
    x = with_store_count(_network_ab_cents(t, period), t)
    return x.select(
        "product_id",
        (F.col("ab_cents_sum").cast("double") / (F.lit(100.0) * F.col("n_stores"))).alias("ab_share"),
    )


def sale_availability(
    t: Tables, period: Period, product_ids=None, corrected: bool = False
) -> DataFrame:
    """PV report per assortment product: ``pv_ab`` (on sale in any mode) and ``pv``.

    ``pv_ab = round2(100 * sum of sale time / (N * T))``. ``pv`` is ``pv_ab`` less the
    network ``ab`` share, floored at 0 and rounded; NULL when the product has no
    snapshots, unless ``corrected``, which counts no snapshots as 0.
    """
    pairs = _pair_sale_micros(t, period, corrected)
    per_product = pairs.groupBy("product_id", "name").agg(F.sum("us").alias("us"))
    if product_ids is not None:
        per_product = per_product.filter(F.col("product_id").isin(list(product_ids)))
    x = with_store_count(per_product, t).join(_network_ab_cents(t, period), "product_id", "left")
    n = F.col("n_stores")
    # pv_ab in hundredths: 100 * 100 * us / (T * N).
    pv_ab_cents = round_ratio_units(F.col("us").cast("decimal(38,0)") * F.lit(100), F.lit(period.micros) * n, 2)
    x = x.withColumn("pv_ab_cents", pv_ab_cents)
    ab_sum = F.coalesce(F.col("ab_cents_sum"), F.lit(0)) if corrected else F.col("ab_cents_sum")
    # pv_ab - a = (pv_ab_cents * N - sum of ab cents) / (100 * N).
    diff_num = F.col("pv_ab_cents").cast("decimal(38,0)") * n - ab_sum
    pv = F.when(diff_num < 0, F.lit(0.0)).otherwise(round_ratio_units(diff_num, n, 0).cast("double") / F.lit(100.0))
    return x.select(
        "product_id",
        "name",
        (F.col("pv_ab_cents").cast("double") / F.lit(100.0)).alias("pv_ab"),
        F.when(ab_sum.isNull(), F.lit(None).cast("double")).otherwise(pv).alias("pv"),
    )
