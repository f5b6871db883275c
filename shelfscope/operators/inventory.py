"""Stock on hand against its uses: orders served from batches, days of cover, booked against logged stock."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import HOLDING_STATUSES, MICROS_PER_HOUR, as_datetime
from shelfscope.functions.timecols import micros_between, ts_lit
from shelfscope.operators.batches import batches_in_stock
from shelfscope.operators.replay import position
from shelfscope.operators.sequence import large_key_cuts, ordered_scan, running_max_before
from shelfscope.operators.stock import SERIES_KEYS, STORE, series_cuts, stock_as_of, stock_series
from shelfscope.sources.tables import Tables

#: Batches without an expiry date are used last.
NO_EXPIRY = as_datetime("9999-12-31")
#: Losses below the smallest amount that a batch can have are rounding.
LEAST_LOSS = 0.001
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def usable_batches(t: Tables, at) -> DataFrame:
    """Batches in stock that orders can take from at an instant."""
    b = batches_in_stock(t)
    return b.filter((b.amount > 0) & (b.expired_at.isNull() | (b.expired_at > ts_lit(as_datetime(at)))))


def _expiry_turn() -> Column:
    """Sorts batches by expiry, those without one last, then by id."""
    return position(F.coalesce("expired_at", ts_lit(NO_EXPIRY)), F.col("batch_id"))


def _queue(rows: DataFrame, order: list[str], ids: list[str], name: str, cuts: DataFrame | None) -> DataFrame:
    """Lay a product's amounts end to end: where each entry begins, and an entry without ids at the end."""
    x = ordered_scan(rows, ["product_id"], order, sums=["amount"], after=["amount"], cuts=cuts)
    begin = F.struct((F.col("sum_amount") - F.col("amount")).alias("at"), F.struct(*ids).alias(name))
    nothing = F.struct(*[F.lit(None).cast("long").alias(c) for c in ids])
    end = F.when(F.col("after_amount").isNull(), F.struct(F.col("sum_amount").alias("at"), nothing.alias(name)))
    return x.select("product_id", F.explode(F.array_compact(F.array(begin, end))).alias("e")).select("product_id", "e.*")


def allocate_batches(t: Tables, at) -> DataFrame:
    """Serve the lines of orders that hold stock from the product's batches, first to expire first.

    A product's lines, laid end to end by their amounts, cover a stretch of the same axis as its
    batches do. Where a line and a batch overlap, the line takes that much from the batch. One
    scan over the begins of both finds every overlap; what lies beyond the batches has none.
    """
    holding = t.sales_orders.filter(F.col("status").isin(*HOLDING_STATUSES)).select("order_id", "created_at")
    lines = t.order_items.filter(F.col("amount") > 0).join(holding, "order_id").select(
        "product_id", "order_id", "item_id", "amount", position(F.col("created_at"), F.col("order_id")).alias("turn")
    )
    batches = usable_batches(t, at).select("product_id", "batch_id", "amount", _expiry_turn().alias("turn"))
    line_cuts = large_key_cuts(lines, ["product_id"], "turn", t.large_key)
    batch_cuts = large_key_cuts(batches, ["product_id"], "turn", t.large_key)
    begins = _queue(lines, ["turn", "item_id"], ["order_id", "item_id"], "line", line_cuts).unionByName(
        _queue(batches, ["turn"], ["batch_id"], "batch", batch_cuts), allowMissingColumns=True
    )
    cuts = None
    if line_cuts is not None or batch_cuts is not None:
        cuts = large_key_cuts(begins, ["product_id"], "at", t.large_key)
    x = ordered_scan(begins, ["product_id"], ["at"], before=["line", "batch"], after=["at"], cuts=cuts)
    x = x.withColumns({"line": F.coalesce("line", "before_line"), "batch": F.coalesce("batch", "before_batch")})
    return x.filter(F.col("line.item_id").isNotNull() & (F.col("after_at") > F.col("at"))).select(
        "line.item_id",
        "batch.batch_id",
        "line.order_id",
        "product_id",
        (F.col("after_at") - F.col("at")).cast("decimal(14,3)").alias("amount"),
    )


def level_falls(t: Tables, at) -> DataFrame:
    """Readings before an instant with ``fell``: how far the level fell since the last known one, else null."""
    s = stock_series(t)
    s = s.filter(s.ts < ts_lit(as_datetime(at)))
    x = ordered_scan(s, SERIES_KEYS, ["log_id"], before=["level"], cuts=series_cuts(t))
    return x.withColumn("fell", F.when(F.col("level") < F.col("before_level"), F.col("before_level") - F.col("level")))


def stock_cover_days(t: Tables, at, days: int = 28) -> DataFrame:
    """Days that each series' stock lasts at its use over the last ``days`` days.

    Use is what the level fell by from one known reading to the next, in order of ``log_id``;
    readings without a level are passed over. Reading a row twice changes nothing.
    """
    at = as_datetime(at)
    per_series = level_falls(t, at).groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("level"), "log_id").alias("last"),
        F.coalesce(F.sum(F.when(F.col("ts") >= ts_lit(at - timedelta(days=days)), F.col("fell"))), F.lit(0.0)).alias("used"),
    )
    level = F.col("last.level")
    return per_series.select(
        "series",
        "product_id",
        F.when(F.col("series") == STORE, F.col("store_key")).alias("store_id"),
        level.alias("level"),
        "used",
        F.when(F.col("used") > 0, F.greatest(level, F.when(level.isNotNull(), F.lit(0.0))) / (F.col("used") / F.lit(float(days)))).alias("cover_days"),
    )


def stock_reconciliation(t: Tables, at) -> DataFrame:
    """Stock booked in batches beside the level last logged, for every pair that either side knows."""
    booked = batches_in_stock(t).groupBy("product_id", F.col("storage_id").alias("store_id")).agg(
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(14,3)"))).cast("decimal(38,3)").alias("booked")
    )
    logged = stock_as_of(t, as_datetime(at)).select(
        "product_id", "store_id", F.col("store_level").alias("logged"), F.lit(True).alias("has_log")
    )
    x = booked.join(logged, ["product_id", "store_id"], "full")
    side = F.when(F.col("has_log").isNull(), "BOOKED").when(F.col("booked").isNull(), "LOGGED").otherwise("BOTH")
    zero = F.lit(0.0)
    return x.select(
        "product_id", "store_id", side.alias("side"), "booked", "logged",
        (F.coalesce("logged", zero) - F.coalesce(F.col("booked").cast("double"), zero)).alias("difference"),
    )


def expected_write_offs(t: Tables, at, days: int = 28) -> DataFrame:
    """How much of each batch in stock will expire unused if stores go on using a product as they did.

    A product's batches are used up one after the other, the first to expire first. By the expiry
    of a batch, what it and the batches before it hold beyond the use until then is lost. The
    losses up to a batch are therefore the greatest such excess so far, and a batch's own loss is
    what it adds to them. A batch without an expiry date loses nothing.
    """
    at = as_datetime(at)
    stores = stock_cover_days(t, at, days).filter(F.col("series") == STORE)
    use = stores.groupBy("product_id").agg((F.sum("used") / F.lit(float(days))).alias("daily_use"))
    batches = usable_batches(t, at).select("product_id", "batch_id", "expired_at", "amount", _expiry_turn().alias("turn"))
    cuts = large_key_cuts(batches, ["product_id"], "turn", t.large_key)
    x = ordered_scan(batches, ["product_id"], ["turn"], sums=["amount"], cuts=cuts).join(use, "product_id", "left")
    usable_days = micros_between(ts_lit(at), F.col("expired_at")) / F.lit(float(MICROS_PER_DAY))
    excess = F.col("sum_amount").cast("double") - F.coalesce("daily_use", F.lit(0.0)) * usable_days
    x = running_max_before(x.withColumn("excess", excess), ["product_id"], "turn", "excess", cuts)
    lost_before = F.greatest("max_before_excess", F.lit(0.0))
    loss = F.least(F.coalesce(F.col("excess"), F.lit(0.0)) - lost_before, F.col("amount").cast("double"))
    return x.select(
        "batch_id", "product_id", "expired_at", "amount", F.when(loss >= LEAST_LOSS, loss).otherwise(0.0).alias("write_off")
    )
