"""Order lifecycle: validating commands, applying each order's first command, item totals.

Commands arrive as a table. Each order's first lifecycle command is checked against the
order's stored status; accepted ones change orders, lines and deliveries. All changed
tables derive from one set of accepted commands, so they stay consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import (
    BLOCKING_DELIVERY_STATUSES,
    EDITABLE_STATUSES,
    HOLDING_STATUSES,
    ITEM_ACTION,
    LIFECYCLE_ACTIONS,
    RESERVATION_HOURS,
    TRANSITIONS,
)
from shelfscope.sources.tables import Tables


def target_status(action: Column, status: Column) -> Column:
    """Status an order moves to when ``action`` is legal from ``status``, else NULL."""
    expr = None
    for act, src, dst in TRANSITIONS:
        cond = (action == act) & (status == src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return expr


def is_blocked(deliveries: Column) -> Column:
    """Whether any delivery is FACT or SHIPPED, which refuses a cancel."""
    return F.coalesce(
        F.exists(deliveries, lambda d: d["status"].isin(*BLOCKING_DELIVERY_STATUSES)), F.lit(False)
    )


def commands(t: Tables) -> DataFrame:
    """Distinct commands with the action trimmed and lower-cased."""
    return t.memo(
        "commands",
        lambda: t.order_commands.dropDuplicates(["command_id"]).withColumn(
            "action", F.lower(F.trim(F.col("action")))
        ),
    )


def assess_commands(cmds: DataFrame, orders: DataFrame) -> DataFrame:
    """Accept or reject lifecycle commands against the orders' stored status.

    ``cmds`` has command_id, order_id, action (normalized); ``orders`` has order_id,
    status, deliveries. Reasons, first that applies: unknown_order, unknown_action,
    illegal_transition, not_cancelable.
    """
    o = orders.select("order_id", F.col("status").alias("_status"), is_blocked(F.col("deliveries")).alias("_blocked"), F.lit(True).alias("_known"))
    x = cmds.join(o, "order_id", "left")
    to = target_status(F.col("action"), F.col("_status"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_order"))
        .when(~F.col("action").isin(*LIFECYCLE_ACTIONS), F.lit("unknown_action"))
        .when(to.isNull(), F.lit("illegal_transition"))
        .when((F.col("action") == "cancel") & F.col("_blocked"), F.lit("not_cancelable"))
    )
    return x.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "new_status", F.when(F.col("accepted"), to)
    ).drop("_status", "_blocked", "_known")


def validate_transitions(t: Tables) -> DataFrame:
    """Every distinct non-item command checked against its order's stored status."""
    cmds = commands(t).filter(F.col("action") != ITEM_ACTION).select("command_id", "order_id", "action", "ts")
    return assess_commands(cmds, t.sales_orders).select("command_id", "order_id", "action", "accepted", "new_status", "reason")


def first_commands(t: Tables) -> DataFrame:
    """Each order's earliest lifecycle command by (ts, command_id), checked against the state machine.

    ``min_by`` is a partial aggregate, so an order with many commands is combined
    map-side instead of gathered into one task.
    """

    def build() -> DataFrame:
        cmds = commands(t).filter(F.col("action") != ITEM_ACTION)
        first = cmds.groupBy("order_id").agg(
            F.min_by(F.struct("command_id", "action", "ts"), F.struct("ts", "command_id")).alias("c")
        ).select("order_id", "c.command_id", "c.action", "c.ts")
        return assess_commands(first, t.sales_orders)

    return t.memo("first_commands", build)


def accepted_first(t: Tables, action: str | None = None) -> DataFrame:
    x = first_commands(t).filter(F.col("accepted"))
    if action is not None:
        x = x.filter(F.col("action") == action)
    return x.select("order_id", "command_id", "action", F.col("ts").alias("cmd_ts"), "new_status")


def _item_counts(t: Tables) -> DataFrame:
    i = t.order_items
    return i.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(i.amount == 0).alias("n_zero")
    )


def _sorted_deliveries(col: Column) -> Column:
    return F.array_sort(col, lambda a, b: F.when(a["delivery_id"] < b["delivery_id"], -1).when(a["delivery_id"] > b["delivery_id"], 1).otherwise(0))


def _set_delivery_status(col: Column, status: str, keep_canceled: bool = False) -> Column:
    def change(d: Column) -> Column:
        new = F.lit(status)
        if keep_canceled:
            new = F.when(d["status"].eqNullSafe("CANCELED"), d["status"]).otherwise(F.lit(status))
        return F.struct(d["delivery_id"].alias("delivery_id"), new.alias("status"))

    return _sorted_deliveries(F.transform(col, change))


def reserve_orders(t: Tables) -> DataFrame:
    """Orders whose first command is an accepted reserve: deadline one hour after it."""
    a = accepted_first(t, "reserve").join(_item_counts(t), "order_id", "left")
    return a.select(
        "order_id",
        F.lit("RESERVED").alias("status"),
        F.col("cmd_ts").alias("status_updated_at"),
        F.timestamp_add("HOUR", F.lit(RESERVATION_HOURS), F.col("cmd_ts")).alias("reserved_until"),
        F.coalesce("n_zero", F.lit(0)).cast("long").alias("items_deleted"),
        (F.coalesce("n_items", F.lit(0)) - F.coalesce("n_zero", F.lit(0))).cast("long").alias("items_reserved"),
    )


def release_orders(t: Tables) -> DataFrame:
    """Orders whose first command is an accepted release: back to draft, lines freed."""
    a = accepted_first(t, "release").join(_item_counts(t), "order_id", "left")
    return a.select(
        "order_id",
        F.lit("DRAFT").alias("status"),
        F.col("cmd_ts").alias("status_updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("reserved_until"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("items_reset"),
    )


def line_sum(price: Column, amount: Column) -> Column:
    """``bround(price * amount, 2)`` as decimal(28,2)."""
    return F.bround(price * amount, 2).cast("decimal(28,2)")


def line_vat_sum(total: Column, vat: Column) -> Column:
    """VAT included in ``total`` at rate ``vat`` percent: ``bround(total * vat / (100 + vat), 4)``.

    The total is narrowed to 22 integer digits first so Spark keeps ten decimal places in
    the quotient; rounding happens once, half to even.
    """
    narrowed = total.cast("decimal(24,2)")
    return F.bround(narrowed * vat / (F.lit(100).cast("decimal(3,0)") + vat), 4).cast("decimal(30,4)")


def reprice_lines(lines: DataFrame, corrected: bool = False) -> DataFrame:
    """Apply new ``_price``/``_vat`` to lines; sums follow only the values that changed.

    ``sum`` is recomputed when the price changed; ``vat_sum`` only when both price and VAT
    rate changed, as the order desk does. ``corrected`` recomputes ``vat_sum`` when
    either changed, so a new rate alone also refreshes it. Changes are NULL-aware.
    """
    price_changed = ~F.col("_price").eqNullSafe(F.col("price"))
    vat_changed = ~F.col("_vat").eqNullSafe(F.col("vat"))
    new_sum = F.when(price_changed, line_sum(F.col("_price"), F.col("amount"))).otherwise(F.col("sum"))
    x = lines.withColumn("_sum", new_sum)
    refresh = (price_changed | vat_changed) if corrected else (price_changed & vat_changed)
    new_vat_sum = F.when(refresh, line_vat_sum(F.col("_sum"), F.col("_vat"))).otherwise(F.col("vat_sum"))
    return x.withColumn("_vat_sum", new_vat_sum)


def confirm_lines(t: Tables, corrected: bool = False) -> DataFrame:
    """Remaining lines of orders whose first command is an accepted confirm, repriced."""
    a = accepted_first(t, "confirm").select("order_id")
    offers = t.products.select("product_id", F.col("package_price").alias("_price"), F.col("vat").alias("_vat"))
    lines = t.order_items.join(a, "order_id", "left_semi").filter(F.col("amount") != 0)
    return reprice_lines(lines.join(offers, "product_id", "left"), corrected)


def confirm_orders(t: Tables, corrected: bool = False) -> DataFrame:
    """Repriced lines of confirmed orders; ``corrected`` refreshes VAT sums on any change."""
    x = confirm_lines(t, corrected)
    return x.select(
        "order_id",
        "item_id",
        F.col("_price").cast("decimal(17,2)").alias("price"),
        F.col("_vat").cast("decimal(5,2)").alias("vat"),
        F.col("_sum").cast("decimal(28,2)").alias("sum"),
        F.col("_vat_sum").cast("decimal(30,4)").alias("vat_sum"),
    )


def pay_orders(t: Tables) -> DataFrame:
    """Accepted pay: order PAID, every delivery not cancelled becomes PAID."""
    a = accepted_first(t, "pay").join(t.sales_orders.select("order_id", "deliveries"), "order_id")
    return a.select(
        "order_id",
        F.lit("PAID").alias("status"),
        F.col("cmd_ts").alias("status_updated_at"),
        _set_delivery_status(F.col("deliveries"), "PAID", keep_canceled=True).alias("deliveries"),
    )


def cancel_orders(t: Tables) -> DataFrame:
    """Accepted cancel: stock transactions released, every delivery cancelled."""
    a = accepted_first(t, "cancel").join(t.sales_orders.select("order_id", "deliveries", "transaction_ids"), "order_id")
    return a.select(
        "order_id",
        F.lit("CANCELED").alias("status"),
        F.col("cmd_ts").alias("status_updated_at"),
        F.coalesce(F.size("transaction_ids"), F.lit(0)).cast("int").alias("transactions_removed"),
        _set_delivery_status(F.col("deliveries"), "CANCELED").alias("deliveries"),
    )


def delete_orders(t: Tables) -> DataFrame:
    """Accepted delete: soft delete, every delivery DELETED."""
    a = accepted_first(t, "delete").join(t.sales_orders.select("order_id", "deliveries"), "order_id")
    return a.select(
        "order_id",
        F.lit("DELETED").alias("status"),
        F.col("cmd_ts").alias("status_updated_at"),
        _set_delivery_status(F.col("deliveries"), "DELETED").alias("deliveries"),
    )


def delivery_changes(action: Column) -> tuple[Column, Column]:
    """An order's deliveries and stock transactions after ``action``."""
    d = F.col("deliveries")
    deliveries = (
        F.when(action == "pay", _set_delivery_status(d, "PAID", keep_canceled=True))
        .when(action == "cancel", _set_delivery_status(d, "CANCELED"))
        .when(action == "delete", _set_delivery_status(d, "DELETED"))
        .otherwise(_sorted_deliveries(d))
    )
    return deliveries, F.when(action == "cancel", F.array().cast("array<bigint>")).otherwise(F.col("transaction_ids"))


def applied_orders(t: Tables) -> DataFrame:
    """New version of every order after its first command, when that command is accepted."""
    o = t.sales_orders
    a = accepted_first(t).select("order_id", "action", "cmd_ts", "new_status")
    x = o.join(a, "order_id", "left")
    act, ts = F.col("action"), F.col("cmd_ts")
    status = F.coalesce(F.col("new_status"), F.col("status"))
    updated = F.when(act.isNotNull(), ts).otherwise(F.col("status_updated_at"))
    reserved = (
        F.when(act == "reserve", F.timestamp_add("HOUR", F.lit(RESERVATION_HOURS), ts))
        .when(act == "release", F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("reserved_until"))
    )
    deliveries, transactions = delivery_changes(act)
    return x.select(
        *[
            {
                "status": status.alias("status"),
                "status_updated_at": updated.alias("status_updated_at"),
                "reserved_until": reserved.alias("reserved_until"),
                "deliveries": deliveries.alias("deliveries"),
                "transaction_ids": transactions.alias("transaction_ids"),
            }.get(c, F.col(c))
            for c in o.columns
        ]
    )


def applied_items(t: Tables) -> DataFrame:
    """New order_items after first commands: reserve drops zero lines and reserves the rest,
    release frees lines, confirm drops zero lines and reprices."""
    i = t.order_items
    a = accepted_first(t).select("order_id", "action")
    offers = t.products.select("product_id", F.col("package_price").alias("_price"), F.col("vat").alias("_vat"))
    x = i.join(a, "order_id", "left").join(offers, "product_id", "left")
    x = x.filter(~(F.col("action").isin("reserve", "confirm") & (F.col("amount") == 0)))
    x = reprice_lines(x)
    confirming = F.col("action") == "confirm"
    cols = {
        "price": F.when(confirming, F.col("_price")).otherwise(F.col("price")).cast("decimal(17,2)"),
        "vat": F.when(confirming, F.col("_vat")).otherwise(F.col("vat")).cast("decimal(5,2)"),
        "sum": F.when(confirming, F.col("_sum")).otherwise(F.col("sum")).cast("decimal(28,2)"),
        "vat_sum": F.when(confirming, F.col("_vat_sum")).otherwise(F.col("vat_sum")).cast("decimal(30,4)"),
        "status": F.when(F.col("action") == "reserve", F.lit("RESERVE"))
        .when(F.col("action") == "release", F.lit("NEW"))
        .otherwise(F.col("status")),
    }
    return x.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in i.columns])


def rejected_first_commands(t: Tables) -> DataFrame:
    return first_commands(t).filter(~F.col("accepted")).select("command_id", "order_id", "action", "ts", "reason")


def order_status_flags(t: Tables) -> DataFrame:
    o = t.sales_orders
    return o.select(
        "order_id",
        (o.status == "CONFIRMED").alias("is_confirmed"),
        o.status.isin(*HOLDING_STATUSES).alias("holds_stock"),
        o.status.isin(*EDITABLE_STATUSES).alias("is_editable"),
        (~is_blocked(o.deliveries)).alias("is_cancelable"),
    )


def delivery_candidates(t: Tables) -> DataFrame:
    o = t.sales_orders
    return o.filter(o.status == "DRAFT").select("order_id", "organization_id", "created_at")


def order_details(t: Tables) -> DataFrame:
    """Nested order view: stored total, lines sorted by id, document and delivery ids."""
    i = t.order_items
    item = F.struct("item_id", "product_id", "amount", "price", "vat", "sum", "vat_sum", "status")
    lines = i.groupBy("order_id").agg(
        F.sum("sum").cast("decimal(38,2)").alias("total"), F.sort_array(F.collect_list(item)).alias("items")
    )
    o = t.sales_orders
    x = o.join(lines, "order_id", "left")
    return x.select(
        "order_id",
        "organization_id",
        "manager_id",
        "status",
        "total",
        F.coalesce("items", F.array().cast(lines.schema["items"].dataType)).alias("items"),
        F.coalesce(F.array_sort("document_ids"), F.array().cast("array<bigint>")).alias("document_ids"),
        F.coalesce(F.array_sort(F.transform("deliveries", lambda d: d["delivery_id"])), F.array().cast("array<bigint>")).alias("delivery_ids"),
    )


def recompute_item_totals(t: Tables) -> DataFrame:
    i = t.order_items
    s = line_sum(i.price, i.amount)
    return i.select("item_id", s.alias("sum"), line_vat_sum(s, i.vat).alias("vat_sum"))


def stale_item_totals(t: Tables) -> DataFrame:
    i = t.order_items
    s = line_sum(i.price, i.amount)
    v = line_vat_sum(s, i.vat)
    x = i.select("item_id", "order_id", i["sum"].alias("stored_sum"), s.alias("sum"), i.vat_sum.alias("stored_vat_sum"), v.alias("vat_sum"))
    return x.filter(~F.col("stored_sum").eqNullSafe(F.col("sum")) | ~F.col("stored_vat_sum").eqNullSafe(F.col("vat_sum")))


def reserved_stock_by_product(t: Tables) -> DataFrame:
    holding = t.sales_orders.filter(F.col("status").isin(*HOLDING_STATUSES)).select("order_id")
    lines = t.order_items.join(holding, "order_id", "left_semi")
    return lines.groupBy("product_id").agg(
        F.sum("amount").cast("decimal(38,3)").alias("held_amount"), F.countDistinct("order_id").alias("orders")
    )


def client_order_summary(t: Tables) -> DataFrame:
    o = t.sales_orders
    totals = t.order_items.groupBy("order_id").agg(F.sum("sum").alias("_total"))
    x = o.join(totals, "order_id", "left")
    holding = x.status.isin(*HOLDING_STATUSES)
    per_client = x.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(x.status.isin(*EDITABLE_STATUSES)).alias("editable"),
        F.count_if(holding).alias("holding"),
        F.sum(F.when(holding, F.col("_total"))).alias("held_value"),
    )
    titles = t.organizations.select("organization_id", F.regexp_replace("title", r"^\s+|\s+$", "").alias("title"))
    return per_client.join(titles, "organization_id", "left").select(
        "organization_id",
        "title",
        F.col("orders").cast("long").alias("orders"),
        F.col("editable").cast("long").alias("editable"),
        F.col("holding").cast("long").alias("holding"),
        F.coalesce(F.col("held_value"), F.lit(0)).cast("decimal(38,2)").alias("held_value"),
    )


def command_rejection_report(t: Tables) -> DataFrame:
    v = validate_transitions(t)
    return v.groupBy("action", "reason").agg(F.count(F.lit(1)).alias("commands"))


def item_changes(t: Tables) -> DataFrame:
    """The last upsert per item_id among distinct upserts of existing orders.

    A change naming a line of another order is ignored. ``max_by`` keeps the latest
    change by (ts, command_id) as a partial aggregate.
    """
    ups = commands(t).filter(F.col("action") == ITEM_ACTION).join(
        t.sales_orders.select("order_id"), "order_id", "left_semi"
    )
    ups = ups.select("order_id", "command_id", "ts", "item.*").filter(F.col("item_id").isNotNull())
    owners = t.order_items.select("item_id", F.col("order_id").alias("_owner"))
    ups = ups.join(owners, "item_id", "left").filter(F.col("_owner").isNull() | (F.col("_owner") == F.col("order_id")))
    latest = ups.groupBy("item_id").agg(
        F.max_by(F.struct("order_id", "command_id", "ts", "product_id", "amount", "price", "vat"), F.struct("ts", "command_id")).alias("c")
    )
    return latest.select("item_id", "c.*")


def apply_item_changes(t: Tables) -> DataFrame:
    """Changed lines after upserts; new lines of reserved orders are reserved."""
    ch = item_changes(t)
    offers = t.products.select("product_id", F.col("package_price").alias("_offer_price"), F.col("vat").alias("_offer_vat"))
    stored = t.order_items.select(
        "item_id", F.col("price").alias("price"), F.col("vat").alias("vat"), F.col("sum").alias("sum"),
        F.col("vat_sum").alias("vat_sum"), F.col("status").alias("_stored_status"), F.lit(True).alias("_exists"),
    )
    order_status = t.sales_orders.select("order_id", F.col("status").alias("_order_status"))
    x = (
        ch.select("item_id", "order_id", "product_id", "amount", F.col("price").alias("_new_price"), F.col("vat").alias("_new_vat"))
        .join(offers, "product_id", "left")
        .join(stored, "item_id", "left")
        .join(order_status, "order_id", "left")
    )
    x = x.withColumn("_price", F.coalesce(F.col("_new_price"), F.col("_offer_price"))).withColumn(
        "_vat", F.coalesce(F.col("_new_vat"), F.col("_offer_vat"))
    )
    existing = reprice_lines(x)
    is_new = F.col("_exists").isNull()
    new_sum = line_sum(F.col("_price"), F.col("amount"))
    status = F.when(
        is_new, F.when(F.col("_order_status") == "RESERVED", F.lit("RESERVE")).otherwise(F.lit("NEW"))
    ).otherwise(F.col("_stored_status"))
    return existing.select(
        "item_id",
        "order_id",
        "product_id",
        F.col("amount").cast("decimal(14,3)").alias("amount"),
        F.col("_price").cast("decimal(17,2)").alias("price"),
        F.col("_vat").cast("decimal(5,2)").alias("vat"),
        F.when(is_new, new_sum).otherwise(F.col("_sum")).cast("decimal(28,2)").alias("sum"),
        F.when(is_new, line_vat_sum(new_sum, F.col("_vat"))).otherwise(F.col("_vat_sum")).cast("decimal(30,4)").alias("vat_sum"),
        status.alias("status"),
    )


def merged_items(t: Tables, changed: DataFrame) -> DataFrame:
    """All order_items after the upserts: ``changed`` lines replace their stored version."""
    i = t.order_items
    untouched = i.join(changed.select("item_id"), "item_id", "left_anti")
    packages = i.select("item_id", "package_id")
    changed_full = changed.join(packages, "item_id", "left")
    return untouched.unionByName(changed_full.select(*i.columns))


def renewed_deadlines(t: Tables) -> DataFrame:
    """Reserved orders with a deadline, renewed to their last accepted change + 1 hour."""
    o = t.sales_orders
    last = item_changes(t).groupBy("order_id").agg(F.max("ts").alias("_last"))
    x = o.filter((o.status == "RESERVED") & o.reserved_until.isNotNull()).join(last, "order_id")
    return x.select("order_id", F.timestamp_add("HOUR", F.lit(RESERVATION_HOURS), F.col("_last")).alias("reserved_until"))
