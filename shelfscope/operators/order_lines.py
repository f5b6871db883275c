"""Order tables after a full replay: lines added, changed and removed, and the orders themselves.

A line's fate needs no walk over its order's commands. Its amount only changes at its own
upserts, so between two of them it is removed exactly when the amount is 0 and the order
accepts a reserve or confirm. Each upsert therefore looks up the latest such command before it,
and the end of the line follows from its last upsert and the order's last commands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import ITEM_ACTION
from shelfscope.operators.orders import delivery_changes, line_sum, line_vat_sum
from shelfscope.operators.replay import POSITION, command_cuts, placed_commands, replay_order_commands, replay_steps
from shelfscope.operators.sequence import next_in_order, ordered_scan
from shelfscope.operators.snapshots import keyed_update
from shelfscope.sources.tables import Tables



def _stored_place() -> Column:
    """Place of the stored lines, before any command."""
    return F.lit(f"-{10**37}").cast(POSITION)


def _line_changes(t: Tables) -> DataFrame:
    """Upserts that change a line, with the order's status and its latest removal of empty lines before them."""
    removes = F.col("accepted") & F.col("action").isin("reserve", "confirm")
    steps = replay_steps(t).withColumn("removal", F.when(removes, F.col("pos")))
    seen = ordered_scan(steps, ["order_id"], ["pos"], before=["removal"], cuts=command_cuts(t))
    seen = seen.filter(F.col("action") == ITEM_ACTION).select(
        "order_id", "command_id", F.col("from_status").alias("order_status"), F.col("before_removal").alias("removal")
    )
    ups = placed_commands(t).filter((F.col("action") == ITEM_ACTION)).select("order_id", "command_id", "pos", "item.*")
    ups = ups.filter(F.col("item_id").isNotNull() & F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    owners = t.order_items.select("item_id", F.col("order_id").alias("_owner"))
    ups = ups.join(owners, "item_id", "left").filter(F.coalesce(F.col("_owner") == F.col("order_id"), F.lit(True)))
    return ups.drop("_owner").join(seen, ["order_id", "command_id"]).drop("command_id")


def replayed_lines(t: Tables) -> DataFrame:
    """Every order line left after the replay, with its totals computed anew."""
    stored = t.order_items.select(
        "order_id", "item_id", _stored_place().alias("pos"), "product_id", "amount", "price", "vat",
        F.col("status").alias("stored_status"),
    )
    rows = stored.unionByName(_line_changes(t), allowMissingColumns=True)
    chained = next_in_order(rows, ["order_id", "item_id"], "pos", ["pos", "removal", "order_status"], command_cuts(t))
    added_again = (F.col("amount") == 0) & (F.col("next_removal") > F.col("pos"))
    lines = chained.groupBy("order_id", "item_id").agg(
        F.max_by(F.struct("pos", "product_id", "amount", "price", "vat"), "pos").alias("now"),
        F.min_by(F.struct("pos", "order_status", "stored_status"), "pos").alias("first"),
        F.max(F.when(added_again, F.struct(F.col("next_pos").alias("pos"), F.col("next_order_status").alias("order_status")))).alias("again"),
    )
    action = F.col("action")
    last = replay_steps(t).filter("accepted").groupBy("order_id").agg(
        F.max(F.when(action.isin("reserve", "confirm"), F.col("pos"))).alias("removal"),
        F.max(F.when(action == "confirm", F.col("pos"))).alias("repricing"),
        F.max(F.when(action.isin("reserve", "release"), F.struct("pos", "action"))).alias("marking"),
    )
    offers = t.products.select("product_id", F.col("package_price").alias("_price"), F.col("vat").alias("_vat"))
    x = lines.join(last, "order_id", "left").select(
        "order_id", "item_id", "now.product_id", "now.amount", "now.price", "now.vat",
        F.col("now.pos").alias("pos"), "removal", "repricing", "marking", "first", "again",
    )
    x = x.filter(~F.coalesce((F.col("amount") == 0) & (F.col("removal") > F.col("pos")), F.lit(False)))
    x = x.join(offers, "product_id", "left")

    repriced = F.coalesce(F.col("repricing") > F.col("pos"), F.lit(False))
    as_stored = F.col("pos") == _stored_place()

    def value(own: str, offered: str):
        return F.when(repriced, F.col(offered)).when(as_stored, F.col(own)).otherwise(F.coalesce(own, offered))

    price, vat = value("price", "_price").cast("decimal(17,2)"), value("vat", "_vat").cast("decimal(5,2)")
    was_added = F.col("first.pos") != _stored_place()
    added = F.coalesce(F.col("again"), F.when(was_added, F.struct("first.pos", "first.order_status")))
    x = x.withColumns({"price": price, "vat": vat, "added": added})
    marked_last = F.col("marking").isNotNull() & (F.col("added").isNull() | (F.col("marking.pos") > F.col("added.pos")))
    reserved = F.when(marked_last, F.col("marking.action") == "reserve").otherwise(F.col("added.order_status") == "RESERVED")
    status = F.when(
        marked_last | F.col("added").isNotNull(), F.when(reserved, F.lit("RESERVE")).otherwise(F.lit("NEW"))
    ).otherwise(F.col("first.stored_status"))
    total = line_sum(F.col("price"), F.col("amount"))
    return x.select(
        "order_id", "item_id", "product_id", F.col("amount").cast("decimal(14,3)").alias("amount"), "price", "vat",
        total.alias("sum"), line_vat_sum(total, F.col("vat")).alias("vat_sum"), status.alias("status"),
    )


def replayed_orders(t: Tables) -> DataFrame:
    """All orders with the status and deadline the replay ends in, and their deliveries and transactions."""
    final = replay_order_commands(t).select("order_id", "status", "status_updated_at", "reserved_until")
    closing = replay_steps(t).filter(F.col("accepted") & F.col("action").isin("pay", "cancel", "delete"))
    last = closing.groupBy("order_id").agg(F.max_by("action", "pos").alias("_act"))
    x = keyed_update(t.sales_orders, final, ["order_id"]).join(last, "order_id", "left")
    deliveries, transactions = delivery_changes(F.col("_act"))
    return x.withColumns({"deliveries": deliveries, "transaction_ids": transactions}).select(*t.sales_orders.columns)
