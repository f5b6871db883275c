"""The replay's order lines and status changes against a model that walks one command after another."""

import pytest
from lifecycle_model import replay_tables

from shelfscope.operators.order_lines import replayed_lines
from shelfscope.operators.replay import order_status_history, replay_order_commands
from shelfscope.plans.orders import run_replay_order_tables
from shelfscope.sources.tables import Tables

LINE = ["order_id", "item_id", "product_id", "amount", "price", "vat", "sum", "vat_sum", "status"]


def _model(t):
    orders = {r.order_id: r.asDict(recursive=True) for r in t.sales_orders.collect()}
    lines = [r.asDict() for r in t.order_items.collect()]
    offers = {r.product_id: (r.package_price, r.vat) for r in t.products.collect()}
    return replay_tables(orders, lines, offers, [r.asDict(recursive=True) for r in t.order_commands.collect()])


@pytest.mark.parametrize("large_key", [2_000_000, 3])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_lines_and_history_equal_a_sequential_walk(spark, request, which, large_key):
    t = Tables(spark, request.getfixturevalue(which), large_key=large_key)
    lines, changes = _model(t)
    got = {(r.order_id, r.item_id): tuple(r) for r in replayed_lines(t).select(*LINE).collect()}
    assert got == {k: tuple(v[c] for c in LINE) for k, v in lines.items()}

    history = order_status_history(t).collect()
    assert sorted((r.order_id, r.command_id, r.from_status, r.status, r.since) for r in history) == sorted(changes)
    by_order = {}
    for r in sorted(history, key=lambda r: (r.order_id, r.change_no)):
        by_order.setdefault(r.order_id, []).append(r)
    final = {r.order_id: r for r in replay_order_commands(t).collect()}
    for order, rows in by_order.items():
        assert [r.change_no for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.until == b.since and a.status == b.from_status for a, b in zip(rows, rows[1:]))
        assert rows[-1].until is None and rows[-1].hours is None
        assert (rows[-1].status, rows[-1].since) == (final[order].status, final[order].status_updated_at)


def test_one_bound_alone_only_selects_rows(spark, sf):
    t = Tables(spark, sf)
    everything = {tuple(r) for r in order_status_history(t).collect()}
    cut = sorted(r[5] for r in everything)[len(everything) // 2]
    later = {tuple(r) for r in order_status_history(t, since=cut).collect()}
    earlier = {tuple(r) for r in order_status_history(t, before=cut).collect()}
    assert later and earlier and later | earlier == everything and not later & earlier


def test_written_orders_carry_the_final_state(spark, sf):
    out = run_replay_order_tables(spark, sf)
    t = Tables(spark, sf)
    orders = {r.order_id: r for r in spark.read.parquet(out["sales_orders"]).collect()}
    assert len(orders) == t.sales_orders.count()
    _, changes = _model(t)
    for r in replay_order_commands(t).collect():
        o = orders[r.order_id]
        assert (o.status, o.status_updated_at, o.reserved_until) == (r.status, r.status_updated_at, r.reserved_until)
    for order in {c[0] for c in changes if c[3] == "CANCELED"}:
        assert orders[order].transaction_ids == [] and {d.status for d in orders[order].deliveries} <= {"CANCELED"}
