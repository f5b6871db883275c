"""Data quality profiles of the raw tables and reference checks between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.timecols import to_micros
from shelfscope.operators.sequence import large_key_cuts, next_in_order, running_max_before
from shelfscope.operators.stock import HUB, STORE
from shelfscope.sources.tables import Tables

UNMATCHED = "UNMATCHED"


def stock_log_quality(t: Tables) -> DataFrame:
    """Per series (unmatched rows form their own): rows, repeats, late entries, null and negative levels.

    A late entry is a row whose time is earlier than the previous row's in log_id order;
    it is found on the previous row as "the next row is earlier".
    """
    known = t.products.select("product_id")
    store_map = t.store_items.select("item_id", F.col("product_id").alias("_sp"), F.col("store_id").alias("_ss")).join(
        known.withColumnRenamed("product_id", "_sp"), "_sp", "left_semi"
    )
    hub_map = t.hub_products.select("hub_product_id", F.col("product_id").alias("_hp")).join(
        known.withColumnRenamed("product_id", "_hp"), "_hp", "left_semi"
    )
    x = t.stock_log.join(store_map, "item_id", "left").join(hub_map, "hub_product_id", "left")
    is_store = F.col("item_id").isNotNull() & F.col("_sp").isNotNull()
    is_hub = F.col("item_id").isNull() & F.col("hub_product_id").isNotNull() & F.col("_hp").isNotNull()
    x = x.select(
        F.when(is_store, F.lit(STORE)).when(is_hub, F.lit(HUB)).otherwise(F.lit(UNMATCHED)).alias("series"),
        F.when(is_store, F.col("_sp")).when(is_hub, F.col("_hp")).alias("product_id"),
        F.when(is_store, F.col("_ss")).alias("store_id"),
        "log_id",
        "ts",
        "level",
    )
    x = x.withColumn("_pk", F.coalesce("product_id", F.lit(-1).cast("long"))).withColumn(
        "_sk", F.coalesce("store_id", F.lit(-1).cast("long"))
    )
    keys = ["series", "_pk", "_sk"]
    raw = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    rows = next_in_order(x, keys, "log_id", ["ts"], large_key_cuts(x, keys, "log_id", t.large_key), drop_repeats=True)
    per = rows.groupBy(*keys).agg(
        F.first("product_id", ignorenulls=True).alias("product_id"),
        F.first("store_id", ignorenulls=True).alias("store_id"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("next_ts") < F.col("ts")).alias("late"),
        F.count_if(F.col("level").isNull()).alias("null_levels"),
        F.count_if(F.col("level") < 0).alias("negative_levels"),
    )
    out = raw.join(per, keys)
    return out.select(
        "series",
        "product_id",
        "store_id",
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated"),
        F.col("late").cast("long").alias("late"),
        F.col("null_levels").cast("long").alias("null_levels"),
        F.col("negative_levels").cast("long").alias("negative_levels"),
    )


def sale_period_quality(t: Tables) -> DataFrame:
    """Per listing: distinct periods, repeats, open, reversed, empty and overlapping periods.

    In start order, a non-empty period overlaps another when some earlier one ends after
    its start, or the next non-empty one starts before its end. Both are running scans
    over the listing's periods (in parts by start for a hot listing); no pairs are formed.
    An open end counts as unbounded.
    """
    sp = t.sale_periods
    raw = sp.groupBy("item_id").agg(F.count(F.lit(1)).alias("raw"))
    d = sp.distinct()
    far = to_micros(F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    d = d.withColumn("s", to_micros(F.col("start_ts"))).withColumn("e", F.coalesce(to_micros(F.col("end_ts")), far))
    usable = d.filter(F.col("end_ts").isNull() | (F.col("end_ts") > F.col("start_ts")))
    cuts = large_key_cuts(usable, ["item_id"], "s", t.large_key)
    scanned = running_max_before(next_in_order(usable, ["item_id"], "s", ["s"], cuts), ["item_id"], "s", "e", cuts)
    overlapping = scanned.filter((F.col("max_before_e") > F.col("s")) | (F.col("next_s") < F.col("e")))
    over = overlapping.groupBy("item_id").agg(F.count(F.lit(1)).alias("overlapping"))
    per = d.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("end_ts").isNull()).alias("open_periods"),
        F.count_if(F.col("end_ts") < F.col("start_ts")).alias("reversed"),
        F.count_if(F.col("end_ts") == F.col("start_ts")).alias("empty"),
    )
    x = raw.join(per, "item_id").join(over, "item_id", "left")
    return x.select(
        "item_id",
        F.col("periods").cast("long"),
        (F.col("raw") - F.col("periods")).cast("long").alias("repeated"),
        F.col("open_periods").cast("long"),
        F.col("reversed").cast("long"),
        F.col("empty").cast("long"),
        F.coalesce(F.col("overlapping"), F.lit(0)).cast("long").alias("overlapping"),
    )


def _reference(name: str, child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    c = child.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    p = parent.select(F.col(key).alias("_v"), F.lit(True).alias("_ok")).distinct()
    x = c.join(p, "_v", "left")
    return x.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"), F.count_if(F.col("_ok").isNull()).cast("long").alias("dangling")
    ).select(F.lit(name).alias("reference"), "row_count", "dangling")


def dangling_references(t: Tables) -> DataFrame:
    """Rows pointing at missing parents, or at organizations of the wrong kind."""
    o = t.organizations

    def kind(k: str) -> DataFrame:
        return o.filter(o.kind == k)

    refs = [
        ("store_items.product_id", t.store_items, "product_id", t.products, "product_id"),
        ("hub_products.product_id", t.hub_products, "product_id", t.products, "product_id"),
        ("weekly_metrics.product_id", t.weekly_metrics, "product_id", t.products, "product_id"),
        ("order_items.product_id", t.order_items, "product_id", t.products, "product_id"),
        ("store_items.store_id", t.store_items, "store_id", kind("STORE"), "organization_id"),
        ("store_items.provider_id", t.store_items, "provider_id", kind("PROVIDER"), "organization_id"),
        ("hub_products.provider_id", t.hub_products, "provider_id", kind("PROVIDER"), "organization_id"),
        ("sales_orders.organization_id", t.sales_orders, "organization_id", kind("CLIENT"), "organization_id"),
        ("stock_log.item_id", t.stock_log, "item_id", t.store_items, "item_id"),
        ("sale_periods.item_id", t.sale_periods, "item_id", t.store_items, "item_id"),
        ("sale_samples.item_id", t.sale_samples, "item_id", t.store_items, "item_id"),
        ("stock_log.hub_product_id", t.stock_log, "hub_product_id", t.hub_products, "hub_product_id"),
        ("order_items.order_id", t.order_items, "order_id", t.sales_orders, "order_id"),
        ("order_commands.order_id", t.order_commands, "order_id", t.sales_orders, "order_id"),
    ]
    frames = [_reference(*r) for r in refs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_sampled_listings(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listings per UTC day of sale snapshots (HyperLogLog++)."""
    s = t.sale_samples
    return s.groupBy(F.to_date(s.ts).alias("day")).agg(
        F.approx_count_distinct("item_id", rsd).cast("double").alias("listings")
    )
