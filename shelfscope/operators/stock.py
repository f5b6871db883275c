"""Stock availability: level intervals, outages, gap filling and joint store-hub outage time.

A stock log row sets a series' level from its row until the next row of the same series
in ``log_id`` order. Store series are keyed by (product, store), so relisted pairs form
one series; the hub series of a product joins the readings of all its hub rows.

Internally times are microseconds, so sums over a period are exact integers and a
product out everywhere all period gets availability exactly 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import Period
from shelfscope.functions.timecols import from_micros, to_micros, ts_lit
from shelfscope.operators.assortment import (
    active_assortment,
    hub_unit_threshold,
    store_unit_threshold,
    with_store_count,
)
from shelfscope.operators.sequence import asof_sums, in_parts, large_key_cuts, next_in_order
from shelfscope.sources.sinks import materialize
from shelfscope.sources.tables import Tables

SERIES_KEYS = ["series", "product_id", "store_key"]
STORE = "STORE"
HUB = "HUB"
#: About how many log rows one task sorts.
TASK_ROWS = 250_000


def _in_series(t: Tables, rows: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """``rows`` with the series of their ``item_id`` or ``hub_product_id``; others are dropped.

    ``few`` names products to keep, so few that their listings can be sent to every task.
    """
    known = t.products.select("product_id")
    listings = t.store_items.select("item_id", "product_id", "store_id").join(known, "product_id", "left_semi")
    hubs = t.hub_products.select("hub_product_id", "product_id").join(known, "product_id", "left_semi")
    if few is not None:
        listings, hubs = (F.broadcast(x.join(F.broadcast(few), "product_id", "left_semi")) for x in (listings, hubs))
    payload = [c for c in rows.columns if c not in ("item_id", "hub_product_id")]
    store = (
        rows.filter(rows.item_id.isNotNull())
        .join(listings, "item_id")
        .select(F.lit(STORE).alias("series"), "product_id", "store_id", *payload)
    )
    hub = (
        rows.filter(rows.item_id.isNull() & rows.hub_product_id.isNotNull())
        .join(hubs, "hub_product_id")
        .select(F.lit(HUB).alias("series"), "product_id", F.lit(None).cast("long").alias("store_id"), *payload)
    )
    return store.unionByName(hub).withColumn(
        "store_key", F.coalesce(F.col("store_id"), F.lit(-1).cast("long"))
    )


def _readings(t: Tables) -> DataFrame:
    return t.stock_log.select("log_id", "item_id", "hub_product_id", "ts", "level")


def stock_series(t: Tables) -> DataFrame:
    """Log rows mapped to their series; rows matching no listing or hub row are dropped.

    Columns: series, product_id, store_id (NULL for the hub), store_key (non-null key),
    log_id, ts, level. Repeated rows are still present.
    """
    return t.memo("stock_series", lambda: _in_series(t, _readings(t)))


def large_product_series(t: Tables) -> DataFrame | None:
    """The part of ``stock_series`` whose products have very many rows; None without such products.

    Rows are counted by listing before they are mapped, so the log itself is not moved.
    """

    def build() -> DataFrame | None:
        if log_rows(t) <= t.large_key:
            return None
        log = t.stock_log
        hub = F.when(log.item_id.isNull(), log.hub_product_id).alias("hub_product_id")
        sizes = _in_series(t, log.groupBy("item_id", hub).agg(F.count(F.lit(1)).alias("n")))
        large = sizes.groupBy("product_id").agg(F.sum("n").alias("n")).filter(F.col("n") > t.large_key)
        large = materialize(t.spark, large.select("product_id"), "large_products")
        return None if large.isEmpty() else _in_series(t, _readings(t), large)

    return t.memo("large_product_series", build)


def log_rows(t: Tables) -> int:
    """Number of rows of the stock log, read off the files' footers."""
    return t.memo("log_rows", t.stock_log.count)


def product_cuts(t: Tables) -> DataFrame | None:
    """Where the log of each product with very many rows is cut, in microseconds."""

    def build() -> DataFrame | None:
        s = large_product_series(t)
        if s is None:
            return None
        return large_key_cuts(s.select("product_id", to_micros(s.ts).alias("at")), ["product_id"], "at", t.large_key)

    return t.memo("product_cuts", build)


def series_cuts(t: Tables) -> DataFrame | None:
    """Where each series with very many rows is cut, by ``log_id``."""

    def build() -> DataFrame | None:
        s = large_product_series(t)  # a series has no more rows than its product
        return None if s is None else large_key_cuts(s, SERIES_KEYS, "log_id", t.large_key)

    return t.memo("series_cuts", build)


def level_changes(t: Tables) -> DataFrame:
    """Each distinct log row of a series with ``next_ts``, the time of the series' next row.

    The next row follows ``log_id`` order over the whole log, whatever its time; the last
    row of a series has ``next_ts`` NULL. Hot series are cut into parts by ``log_id``.
    """

    def build() -> DataFrame:
        return next_in_order(
            stock_series(t),
            SERIES_KEYS,
            "log_id",
            ["ts"],
            cuts=series_cuts(t),
            drop_repeats=True,
            tasks=-(-log_rows(t) // TASK_ROWS),
            large=large_product_series(t),
        )

    return t.memo("level_changes", build)


def stock_level_intervals(t: Tables, to) -> DataFrame:
    """Level intervals of every series up to ``to``: rows with ts < to, ending at the next row."""
    end = ts_lit(to)
    lc = level_changes(t)
    return lc.filter(lc.ts < end).select(
        "log_id",
        "series",
        "product_id",
        "store_id",
        lc.ts.alias("start_ts"),
        F.coalesce(lc.next_ts, end).alias("end_ts"),
        "level",
    )


def _thresholds(t: Tables) -> DataFrame:
    """Store and hub thresholds keyed like the series: (series, product_id, store_key)."""
    store = store_unit_threshold(t).select(
        F.lit(STORE).alias("series"), "product_id", F.col("store_id").alias("store_key"), "threshold"
    )
    hub = hub_unit_threshold(t).select(
        F.lit(HUB).alias("series"), "product_id", F.lit(-1).cast("long").alias("store_key"), "threshold"
    )
    return store.unionByName(hub)


def series_levels(t: Tables) -> DataFrame:
    """Distinct log rows with the time of the series' next row and the series' threshold."""
    return _with_threshold(t, level_changes(t))


def _with_threshold(t: Tables, rows: DataFrame) -> DataFrame:
    return rows.join(_thresholds(t), SERIES_KEYS, "left").withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(1.0)))


def outage_rows(t: Tables, period: Period) -> DataFrame:
    """Rows below threshold touching the period, ends cut at ``to``; reversed rows dropped.

    They are few beside the log, so they are written once and all reports of the period read them.
    """

    def build() -> DataFrame:
        start, end = ts_lit(period.start), ts_lit(period.end)
        lc = level_changes(t)
        until = F.coalesce("next_ts", end)
        touching = lc.filter((lc.ts < end) & (until >= start) & (F.least(until, end) >= lc.ts))
        rows = _with_threshold(t, touching).filter("level < threshold")
        return materialize(
            t.spark,
            rows.select(*SERIES_KEYS, "store_id", "log_id", F.col("ts").alias("start_ts"), F.least(until, end).alias("end_ts")),
            "outage_rows",
        )

    return t.memo(("outage_rows", period), build)


def store_stockouts(t: Tables, period: Period) -> DataFrame:
    """Store intervals below the pair's threshold that touch the period, ends cut at ``to``."""
    o = outage_rows(t, period)
    return o.filter(o.series == STORE).select("log_id", "product_id", "store_id", "start_ts", "end_ts")


def hub_stockouts(t: Tables, period: Period) -> DataFrame:
    """Distinct hub intervals below the product's hub threshold touching the period."""
    o = outage_rows(t, period)
    return o.filter(o.series == HUB).select("product_id", "start_ts", "end_ts").distinct()


def _last_readings(t: Tables, at) -> tuple[DataFrame, DataFrame]:
    """Per store series and per product hub series, the reading with the highest log_id before ``at``.

    The log is reduced to one reading of each listing and hub row before it is mapped. Level and time
    are taken one by one: Spark would sort the whole log to take them as one struct.
    """
    reading = [F.max_by(c, "log_id").alias(c) for c in ("level", "ts")]
    log = t.stock_log.filter(t.stock_log.ts < ts_lit(at))
    hub = F.when(log.item_id.isNull(), log.hub_product_id).alias("hub_product_id")
    latest = log.groupBy("item_id", hub).agg(F.max("log_id").alias("log_id"), *reading)
    last = _in_series(t, latest).groupBy(*SERIES_KEYS).agg(*reading)
    store = last.filter(last.series == STORE).select(
        "product_id", F.col("store_key").alias("store_id"), F.col("level").alias("store_level"), F.col("ts").alias("store_ts")
    )
    hub = last.filter(last.series == HUB).select("product_id", F.col("level").alias("hub_level"), F.col("ts").alias("hub_ts"))
    return store, hub


def stock_as_of(t: Tables, at) -> DataFrame:
    """Last store and hub level and time of each store series before ``at``."""
    store, hub = _last_readings(t, at)
    return store.join(hub, "product_id", "left").select(
        "product_id", "store_id", "store_level", "store_ts", "hub_level", "hub_ts"
    )


def pair_fill_flags(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Per assortment pair (with name), whether a whole-period STORE and HUB outage is filled in.

    A side is filled when it has no logged outage row, its last reading before ``to`` is
    at or before ``from`` and below the threshold. A missing reading counts as level 0
    at ``from``. Unless ``corrected``, the hub reading is reached through the store's
    own history, so a pair with no store history sees an empty hub.
    """

    def build() -> DataFrame:
        start = ts_lit(period.start)
        store_last, hub_last = _last_readings(t, period.end)
        o = outage_rows(t, period)
        outs = o.groupBy("product_id", "store_key").agg(
            F.max(F.when(o.series == STORE, F.lit(True))).alias("_so"),
            F.max(F.when(o.series == HUB, F.lit(True))).alias("_ho"),
        )
        store_out = outs.filter(F.col("_so").isNotNull()).select("product_id", F.col("store_key").alias("store_id"), "_so")
        hub_out = outs.filter(F.col("_ho").isNotNull()).select("product_id", "_ho")
        x = (
            active_assortment(t)
            .join(store_last, ["product_id", "store_id"], "left")
            .join(hub_last, "product_id", "left")
            .join(store_out, ["product_id", "store_id"], "left")
            .join(hub_out, "product_id", "left")
            .join(store_unit_threshold(t).withColumnRenamed("threshold", "_ts"), ["product_id", "store_id"], "left")
            .join(hub_unit_threshold(t).withColumnRenamed("threshold", "_th"), "product_id", "left")
        )
        has_store_row = F.col("store_ts").isNotNull()
        hub_ts = F.col("hub_ts") if corrected else F.when(has_store_row, F.col("hub_ts"))
        hub_level = F.col("hub_level") if corrected else F.when(has_store_row, F.col("hub_level"))
        store_fill = (
            F.col("_so").isNull()
            & (F.coalesce(F.col("store_ts"), start) <= start)
            & (F.coalesce(F.col("store_level"), F.lit(0.0)) < F.coalesce(F.col("_ts"), F.lit(1.0)))
        )
        hub_fill = (
            F.col("_ho").isNull()
            & (F.coalesce(hub_ts, start) <= start)
            & (F.coalesce(hub_level, F.lit(0.0)) < F.coalesce(F.col("_th"), F.lit(1.0)))
        )
        return x.select("product_id", "name", "store_id", store_fill.alias("store_fill"), hub_fill.alias("hub_fill"))

    return t.memo(("pair_fill_flags", period, corrected), build)


def fill_missing_stockouts(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Whole-period outages for assortment pairs last seen empty before the period."""
    flags = pair_fill_flags(t, period, corrected)
    sides = F.filter(
        F.array(F.when(F.col("store_fill"), F.lit(STORE)), F.when(F.col("hub_fill"), F.lit(HUB))),
        lambda v: v.isNotNull(),
    )
    return flags.select("product_id", "store_id", F.explode(sides).alias("side")).select(
        "product_id", "store_id", "side", ts_lit(period.start).alias("start_ts"), ts_lit(period.end).alias("end_ts")
    )


def clip_outage_intervals(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Store, hub and filled outages of assortment pairs, clamped to the period.

    Hub outages are repeated once per assortment store of their product.
    """
    start, end = ts_lit(period.start), ts_lit(period.end)
    pairs = active_assortment(t).select("product_id", "store_id")
    store = store_stockouts(t, period).join(pairs, ["product_id", "store_id"], "left_semi").select(
        "product_id", "store_id", F.lit(STORE).alias("side"), "start_ts", "end_ts"
    )
    hub = hub_stockouts(t, period).join(pairs, "product_id").select(
        "product_id", "store_id", F.lit(HUB).alias("side"), "start_ts", "end_ts"
    )
    rows = store.unionByName(hub).unionByName(fill_missing_stockouts(t, period, corrected))
    return rows.select(
        "product_id",
        "store_id",
        "side",
        F.greatest("start_ts", start).alias("start_ts"),
        F.least("end_ts", end).alias("end_ts"),
    )


def outage_micros(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Per assortment pair: name, and store, hub and joint (both at once) outage microseconds.

    The joint time sums the overlap of every store outage with every hub outage of the
    pair without forming the pairs: with H(x) the total logged hub outage time of the
    product before x, a store outage [a, b) overlaps hub outages for H(b) - H(a). H is
    read off prefix sums of hub interval starts and ends at each store outage end (an
    as-of lookup), so the work is linear in the number of intervals even for a product
    that is out often. A pair with a filled whole-period hub outage has no logged hub
    outage (H is 0), and its joint time is its whole store outage time instead.
    """

    def build() -> DataFrame:
        origin = to_micros(ts_lit(period.start))
        total = F.lit(period.micros).cast("long")
        zero = F.lit(0).cast("long")
        flags = pair_fill_flags(t, period, corrected)
        pairs = active_assortment(t).select("product_id", "store_id")
        logged = store_stockouts(t, period).join(pairs, ["product_id", "store_id"], "left_semi").select(
            "product_id",
            "store_id",
            F.greatest(to_micros(F.col("start_ts")) - origin, zero).alias("a"),
            F.least(to_micros(F.col("end_ts")) - origin, total).alias("b"),
        )
        filled = flags.filter("store_fill").select("product_id", "store_id", zero.alias("a"), total.alias("b"))
        spans = logged.unionByName(filled)
        hub = hub_stockouts(t, period).select(
            "product_id",
            F.greatest(to_micros(F.col("start_ts")) - origin, zero).alias("a"),
            F.least(to_micros(F.col("end_ts")) - origin, total).alias("b"),
        )
        one = F.lit(1).cast("long")
        events = hub.select(
            "product_id",
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("at"), one.alias("n_start"), F.col("a").alias("s_start"), zero.alias("n_end"), zero.alias("s_end")),
                    F.struct(F.col("b").alias("at"), zero.alias("n_start"), zero.alias("s_start"), one.alias("n_end"), F.col("b").alias("s_end")),
                )
            ).alias("e"),
        ).select("product_id", "e.*")
        points = spans.select(
            "product_id",
            "store_id",
            F.explode(
                F.array(
                    F.struct(F.col("b").alias("at"), one.alias("sign"), (F.col("b") - F.col("a")).alias("len")),
                    F.struct(F.col("a").alias("at"), (-one).alias("sign"), zero.alias("len")),
                )
            ).alias("p"),
        ).select("product_id", "store_id", "p.*")
        h = asof_sums(events, points, ["product_id"], "at", ["n_start", "s_start", "n_end", "s_end"], product_cuts(t), origin)
        hub_before = (
            F.col("at") * F.col("sum_n_start") - F.col("sum_s_start") - F.col("at") * F.col("sum_n_end") + F.col("sum_s_end")
        )
        per_pair = h.groupBy("product_id", "store_id").agg(
            F.sum(F.col("sign") * hub_before).alias("h_joint"), F.sum("len").alias("store_us")
        )
        hub_len = hub.groupBy("product_id").agg(F.sum(F.col("b") - F.col("a")).alias("hub_logged_us"))
        x = flags.join(per_pair, ["product_id", "store_id"], "left").join(hub_len, "product_id", "left")
        store_us = F.coalesce(F.col("store_us"), zero)
        joint = F.coalesce(F.col("h_joint"), zero) + F.when(F.col("hub_fill"), store_us).otherwise(zero)
        return x.select(
            "product_id",
            "name",
            "store_id",
            store_us.cast("long").alias("store_us"),
            F.when(F.col("hub_fill"), total).otherwise(F.coalesce(F.col("hub_logged_us"), zero)).cast("long").alias("hub_us"),
            joint.cast("long").alias("joint_us"),
        )

    return t.memo(("outage_micros", period, corrected), build)


def joint_stockout_time(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Seconds of the period each assortment pair was out at its store and the hub at once."""
    o = outage_micros(t, period, corrected)
    return o.select("product_id", "store_id", (F.col("joint_us") / F.lit(1e6)).alias("joint_seconds"))


def hub_store_outage_split(t: Tables, period: Period) -> DataFrame:
    """Per assortment pair, outage seconds at the store, at the hub and at both."""
    o = outage_micros(t, period)
    return o.select(
        "product_id",
        "store_id",
        (F.col("store_us") / F.lit(1e6)).alias("store_seconds"),
        (F.col("hub_us") / F.lit(1e6)).alias("hub_seconds"),
        (F.col("joint_us") / F.lit(1e6)).alias("joint_seconds"),
    )


def product_joint_micros(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """Per assortment product, name and the summed joint outage microseconds of its pairs."""
    o = outage_micros(t, period, corrected)
    return o.groupBy("product_id", "name").agg(F.sum("joint_us").cast("long").alias("joint_us"))


def stock_availability(t: Tables, period: Period, corrected: bool = False) -> DataFrame:
    """PSB: percent of store-time each assortment product was in stock at its store or the hub.

    ``psb = 100 * (1 - S / (N * T))`` with S the joint outage time over the product's
    assortment pairs; stores that do not list the product count as available.
    """
    total = float(period.micros)
    x = with_store_count(product_joint_micros(t, period, corrected), t)
    psb = F.lit(100.0) * (F.lit(1.0) - F.col("joint_us").cast("double") / (F.col("n_stores").cast("double") * F.lit(total)))
    return x.select("product_id", "name", psb.alias("psb"))


def store_availability(t: Tables, period: Period) -> DataFrame:
    """Per assortment pair, percent of the period in stock at the store or the hub."""
    o = outage_micros(t, period)
    psb = F.lit(100.0) * (F.lit(1.0) - F.col("joint_us").cast("double") / F.lit(float(period.micros)))
    return o.select("product_id", "store_id", psb.alias("psb_store"))


def top_joint_outage_products(t: Tables, period: Period, limit: int = 50) -> DataFrame:
    """The ``limit`` assortment products with the most joint outage store-hours."""
    from pyspark.sql import Window

    x = product_joint_micros(t, period)
    hours = (F.col("joint_us") / F.lit(3.6e9)).alias("joint_hours")
    ranked = x.select("product_id", "name", hours)
    w = Window.orderBy(F.col("joint_hours").desc(), F.col("product_id").asc())
    # A global top-k: Spark plans this as a per-partition limit then one small final sort.
    top = ranked.orderBy(F.col("joint_hours").desc(), F.col("product_id").asc()).limit(limit)
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "product_id", "name", "joint_hours")


def stockout_episodes(t: Tables, to) -> DataFrame:
    """Merge consecutive out-of-stock store intervals into episodes.

    Out rows of one pair whose intervals, ordered by start, overlap or touch form one
    episode. The merge is a running maximum of ends compared with the next start, done
    with the scans in parts so a hot listing does not land in one task.
    """
    iv = stock_level_intervals(t, to).filter(F.col("series") == STORE)
    iv = iv.filter(F.col("end_ts") >= F.col("start_ts"))
    iv = iv.join(store_unit_threshold(t), ["product_id", "store_id"], "left")
    out = iv.filter(F.col("level") < F.coalesce(F.col("threshold"), F.lit(1.0))).select(
        "product_id",
        "store_id",
        "log_id",
        to_micros(F.col("start_ts")).alias("a"),
        to_micros(F.col("end_ts")).alias("b"),
    )
    return merge_spans(out, ["product_id", "store_id"], product_cuts(t)).select(
        "product_id",
        "store_id",
        from_micros(F.col("a")).alias("start_ts"),
        from_micros(F.col("b")).alias("end_ts"),
        ((F.col("b") - F.col("a")) / F.lit(3.6e9)).alias("hours"),
        F.col("readings").cast("long").alias("readings"),
    )


def merge_spans(spans: DataFrame, keys: list[str], cuts: DataFrame | None) -> DataFrame:
    """Union of overlapping or touching [a, b] spans per key, with the count of merged rows.

    A span starts a new group when its start exceeds the largest end of every earlier span
    (ordered by start, then end, then ``log_id``). The running maximum is computed inside
    the parts of large keys and carried across them through a table with one row per part.
    """
    from pyspark.sql import Window

    part = keys + ["_bucket"]
    s = in_parts(spans, F.col("a"), cuts)
    order = ["a", "b", "log_id"]
    w_run = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_prev_max", F.max("b").over(w_run))
    if cuts is not None:
        bucket_max = s.filter(F.col("_bucket").isNotNull()).groupBy(*part).agg(F.max("b").alias("_bmax"))
        wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carry = bucket_max.select(*part, F.max("_bmax").over(wb).alias("_carry"))
        s = s.join(carry, part, "left").withColumn("_prev_max", F.greatest("_prev_max", "_carry"))
    s = s.withColumn("_new", F.col("_prev_max").isNull() | (F.col("a") > F.col("_prev_max")))
    # Episode id: the start of the span that opened it is the running max of opening starts.
    s = s.withColumn("_open_at", F.when(F.col("_new"), F.col("a")))
    w_ep = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_ep", F.max("_open_at").over(w_ep))
    if cuts is not None:
        bucket_open = s.filter(F.col("_bucket").isNotNull()).groupBy(*part).agg(F.max("_open_at").alias("_bo"))
        wb2 = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carry2 = bucket_open.select(*part, F.max("_bo").over(wb2).alias("_carry_ep"))
        s = s.join(carry2, part, "left").withColumn("_ep", F.coalesce("_ep", "_carry_ep"))
    return s.groupBy(*keys, "_ep").agg(
        F.min("a").alias("a"), F.max("b").alias("b"), F.count(F.lit(1)).alias("readings")
    )
