"""Order lifecycle queries and the batch job that applies first commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import demand as D
from shelfscope.operators import orders as O
from shelfscope.sources.sinks import new_output_dir, stored, write_table
from shelfscope.sources.tables import Tables

ORDER_COLUMNS = ["order_id", "status", "status_updated_at", "reserved_until", "deliveries", "transaction_ids"]


def validate_transitions(spark: SparkSession, path: str) -> DataFrame:
    return O.validate_transitions(Tables(spark, path))


def reserve_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.reserve_orders(Tables(spark, path))


def release_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.release_orders(Tables(spark, path))


def confirm_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.confirm_orders(Tables(spark, path))


def pay_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.pay_orders(Tables(spark, path))


def cancel_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.cancel_orders(Tables(spark, path))


def delete_orders(spark: SparkSession, path: str) -> DataFrame:
    return O.delete_orders(Tables(spark, path))


def order_status_flags(spark: SparkSession, path: str) -> DataFrame:
    return O.order_status_flags(Tables(spark, path))


def delivery_candidates(spark: SparkSession, path: str) -> DataFrame:
    return O.delivery_candidates(Tables(spark, path))


def order_details(spark: SparkSession, path: str) -> DataFrame:
    return O.order_details(Tables(spark, path))


def recompute_item_totals(spark: SparkSession, path: str) -> DataFrame:
    return O.recompute_item_totals(Tables(spark, path))


def stale_item_totals(spark: SparkSession, path: str) -> DataFrame:
    return O.stale_item_totals(Tables(spark, path))


def reserved_stock_by_product(spark: SparkSession, path: str) -> DataFrame:
    return O.reserved_stock_by_product(Tables(spark, path))


def client_order_summary(spark: SparkSession, path: str) -> DataFrame:
    return O.client_order_summary(Tables(spark, path))


def command_rejection_report(spark: SparkSession, path: str) -> DataFrame:
    return O.command_rejection_report(Tables(spark, path))


def apply_order_commands(spark: SparkSession, path: str) -> DataFrame:
    """New sales_orders rows after each order's first command (lazy; see ``run_apply_order_commands``)."""
    t = Tables(spark, path)
    return O.applied_orders(t).select(*ORDER_COLUMNS)


def run_apply_order_commands(
    spark: SparkSession, path: str, output: str | None = None, action: str | None = None
) -> dict[str, str]:
    """Batch job: write new sales_orders and order_items and the rejected first commands.

    With ``action`` only first commands of that kind take effect. The checked first
    commands are written once and every output derives from that file, so orders, lines
    and the rejection list agree even if a task is retried.
    """
    out = output or new_output_dir(spark, "apply_order_commands")
    checked = O.first_commands(Tables(spark, path))
    if action is not None:
        checked = checked.filter(F.col("action") == action)
    checked_at = write_table(checked, f"{out}/first_commands")
    t = Tables(spark, path)
    t.memo("first_commands", lambda: spark.read.parquet(checked_at))
    return {
        "first_commands": checked_at,
        "sales_orders": write_table(O.applied_orders(t), f"{out}/sales_orders"),
        "order_items": write_table(O.applied_items(t), f"{out}/order_items"),
        "rejected": write_table(O.rejected_first_commands(t), f"{out}/rejected_commands"),
    }


def updated_orders(spark: SparkSession, path: str) -> DataFrame:
    """The orders that the job of first commands wrote."""
    return spark.read.parquet(run_apply_order_commands(spark, path)["sales_orders"]).select(*ORDER_COLUMNS)


def _carried_out(spark: SparkSession, path: str, action: str, changes) -> DataFrame:
    """Write the orders and lines after the first commands of one kind; return what they changed."""
    written = run_apply_order_commands(spark, path, action=action)
    t = Tables(spark, path)
    t.memo("first_commands", lambda: spark.read.parquet(written["first_commands"]))
    return stored(changes(t), f"{action}_orders")


def carry_out_reserves(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "reserve", O.reserve_orders)


def carry_out_releases(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "release", O.release_orders)


def carry_out_confirms(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "confirm", O.confirm_orders)


def carry_out_payments(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "pay", O.pay_orders)


def carry_out_cancels(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "cancel", O.cancel_orders)


def carry_out_deletes(spark: SparkSession, path: str) -> DataFrame:
    return _carried_out(spark, path, "delete", O.delete_orders)


def replay_order_commands(spark: SparkSession, path: str) -> DataFrame:
    from shelfscope.operators.replay import replay_order_commands as replay

    return replay(Tables(spark, path))


def order_status_history(spark: SparkSession, path: str, since=None, before=None) -> DataFrame:
    """Every change of status with the hours that it lasted; each bound may be left out."""
    from shelfscope.operators.replay import order_status_history as history

    return history(Tables(spark, path), since, before)


def run_replay_order_tables(spark: SparkSession, path: str, output: str | None = None) -> dict[str, str]:
    """Batch job: replay all commands and write the new orders and order lines to a new folder.

    Every command's verdict is written once; both tables derive from it.
    """
    from shelfscope.operators import order_lines
    from shelfscope.operators.replay import replay_steps

    out = output or new_output_dir(spark, "replay_order_tables")
    steps_at = write_table(replay_steps(Tables(spark, path)), f"{out}/command_verdicts")
    t = Tables(spark, path)
    t.memo("replay_steps", lambda: spark.read.parquet(steps_at))
    return {
        "command_verdicts": steps_at,
        "order_items": write_table(order_lines.replayed_lines(t), f"{out}/order_items"),
        "sales_orders": write_table(order_lines.replayed_orders(t), f"{out}/sales_orders"),
    }


def replay_order_tables(spark: SparkSession, path: str) -> DataFrame:
    """The order lines that the full replay wrote."""
    return spark.read.parquet(run_replay_order_tables(spark, path)["order_items"])


def apply_item_changes(spark: SparkSession, path: str) -> DataFrame:
    return O.apply_item_changes(Tables(spark, path))


def run_apply_item_changes(spark: SparkSession, path: str, output: str | None = None) -> dict[str, str]:
    """Batch job: write changed lines, merged order_items and the reserved orders' renewed deadlines."""
    t = Tables(spark, path)
    out = output or new_output_dir(spark, "apply_item_changes")
    changed_at = write_table(O.apply_item_changes(t), f"{out}/changed")
    return {
        "changed": changed_at,
        "order_items": write_table(O.merged_items(t, spark.read.parquet(changed_at)), f"{out}/order_items"),
        "deadlines": write_table(O.renewed_deadlines(t), f"{out}/deadlines"),
    }


def changed_items(spark: SparkSession, path: str) -> DataFrame:
    """The changed lines that the job of item changes wrote."""
    return spark.read.parquet(run_apply_item_changes(spark, path)["changed"])


def suggest_products(spark: SparkSession, path: str, most: int = 10) -> DataFrame:
    """Up to ``most`` further products for each draft order, by what other orders combine with its products."""
    return D.suggest_products(Tables(spark, path), most)
