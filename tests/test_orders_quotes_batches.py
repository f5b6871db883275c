"""Orders, quotes and stock batches: sequential model, worked cases and properties."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lifecycle_model import replay
from shelfscope.operators import batches, orders, quotes
from shelfscope.operators.replay import replay_order_commands
from shelfscope.sources.tables import Tables


def _model(folder):
    o = {r["order_id"]: r for r in pq.read_table(f"{folder}/sales_orders.parquet").to_pylist()}
    items = {}
    for r in pq.read_table(f"{folder}/order_items.parquet").to_pylist():
        items.setdefault(r["order_id"], {})[r["item_id"]] = r["amount"]
    return replay(o, items, pq.read_table(f"{folder}/order_commands.parquet").to_pylist())


def _as_dict(rows):
    return {r.order_id: {k: v for k, v in r.asDict().items() if k != "order_id"} for r in rows}


@pytest.mark.parametrize("large_key", [2_000_000, 40])
def test_replay_matches_sequential_model(spark, sf, large_key):
    t = Tables(spark, sf, large_key=large_key)
    assert _as_dict(replay_order_commands(t).collect()) == _model(sf)


def test_replay_on_odd_rows(spark, odd):
    assert _as_dict(replay_order_commands(Tables(spark, odd)).collect()) == _model(odd)


def test_every_state_action_pair(spark, sf):
    """Each of the 42 (status, action) pairs, with and without a blocking delivery."""
    from shelfscope.config import LIFECYCLE_ACTIONS, ORDER_STATUSES, TRANSITIONS

    legal = {(a, s): d for a, s, d in TRANSITIONS}
    rows = []
    for s in ORDER_STATUSES:
        for a in LIFECYCLE_ACTIONS:
            for blocked in (False, True):
                rows.append((s, a, blocked))
    df = spark.createDataFrame(rows, "status string, action string, blocked boolean")
    got = df.select("status", "action", "blocked", orders.target_status(F.col("action"), F.col("status")).alias("to")).collect()
    assert len(got) == 84
    for r in got:
        assert r.to == legal.get((r.action, r.status))


def test_first_command_outputs_agree(spark, sf):
    t = Tables(spark, sf)
    applied = {r.order_id: r for r in orders.applied_orders(t).collect()}
    for r in orders.reserve_orders(t).collect():
        assert applied[r.order_id].status == "RESERVED"
        assert applied[r.order_id].reserved_until == r.reserved_until
    for r in orders.cancel_orders(t).collect():
        assert applied[r.order_id].transaction_ids == []
        assert all(d.status == "CANCELED" for d in r.deliveries)
    for r in orders.pay_orders(t).collect():
        assert all(d.status in ("PAID", "CANCELED") for d in r.deliveries)


def test_item_totals_round_half_even(spark):
    df = spark.createDataFrame([(Decimal("100.00"), Decimal("1.000"), Decimal("20.00"))], "price decimal(17,2), amount decimal(14,3), vat decimal(5,2)")
    r = df.select(orders.line_sum(F.col("price"), F.col("amount")).alias("s")).select(
        "s", orders.line_vat_sum(F.col("s"), F.lit(Decimal("20.00")).cast("decimal(5,2)")).alias("v")
    ).collect()[0]
    assert r.s == Decimal("100.00") and r.v == Decimal("16.6667")


@pytest.mark.parametrize(
    "total, rate, vat",
    [("100", "20", "16.60"), ("110", "10", "10.00"), ("15", "20", "2.40"), ("16.2", "20", "2.80")],
)
def test_quote_vat_is_rounded_before_the_rate(spark, total, rate, vat):
    df = spark.createDataFrame([(Decimal(total), Decimal(rate))], "t decimal(32,5), r decimal(5,2)")
    got = df.select(quotes.included_vat(F.col("t"), F.col("r")).alias("v")).collect()[0].v
    assert got == Decimal(vat)


@pytest.mark.parametrize("line, page, row", [(1, 1, 14), (30, 1, 43), (31, 2, 46), (72, 2, 87), (73, 3, 90)])
def test_page_positions(spark, line, page, row):
    p, r = quotes.sheet_position(F.lit(line))
    got = spark.range(1).select(p.alias("p"), r.alias("r")).collect()[0]
    assert (got.p, got.r) == (page, row)


@pytest.mark.parametrize("n, pages", [(24, 1), (25, 2), (72, 3)])
def test_page_counts(spark, n, pages):
    assert spark.range(1).select(quotes.page_count(F.lit(n)).alias("c")).collect()[0].c == pages


def test_money_text_uses_exact_binary_value(spark):
    from shelfscope.functions.numeric import two_decimals_text

    values = [16.605, 2.675, 16.6, 1234567.125, 0.125, 0.375, 2.665, 1.005, 1e15 + 0.5, -2.675, 0.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r.t for r in df.select(two_decimals_text(F.col("x")).alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in values] + [None]


def test_quote_totals_cover_every_order(spark, sf):
    t = Tables(spark, sf)
    totals = quotes.quote_totals(t)
    assert totals.count() == t.sales_orders.count()
    assert totals.filter(~F.col("total_text").endswith(" руб.")).count() == 0


def test_batch_errors(spark, sf):
    t = Tables(spark, sf)
    got = {r.batch_id: r for r in batches.batch_intake(t).collect()}
    raw = {r["batch_id"]: r for r in pq.read_table(f"{sf}/raw_batches.parquet").to_pylist()}
    assert set(got) == set(raw)
    for bid, r in got.items():
        assert r.valid == (len(r.errors) == 0)
        text = (raw[bid]["product"] or "").strip()
        assert ("product_required" in r.errors) == (text == "")


def test_clean_batches_parses_only_strict_forms(spark):
    # Form texts made up for the test: padded, decimal comma, words, impossible dates.
    rows = [
        (1, " 100001 ", "12", "5", " 3240 ", "86030,58", "2024-02-30", "2024-04-26 12:07", " ", "NEW"),
        (2, "abc", None, "", "много", "10.5", "2024-04-23 12:07:02", "31/12/2024", "x", "NEW"),
    ]
    from shelfscope.schemas import RAW_BATCHES

    df = spark.createDataFrame(rows, RAW_BATCHES)
    got = {r.batch_id: r for r in batches.clean_batches(df).collect()}
    assert got[1].product_id == 100001 and got[1].amount == Decimal("3240.000")
    assert got[1].estimate_price is None and got[1].created_at is None
    assert got[1].expired_at == datetime(2024, 4, 26, 12, 7) and got[1].gtd_code is None
    assert got[2].product_id is None and got[2].amount is None and got[2].estimate_price == Decimal("10.50")
    assert got[2].expired_at is None


SQL_CASES = [
    ("validate_transitions", "VALIDATE_TRANSITIONS_SQL", ["command_id"]),
    ("command_rejection_report", "COMMAND_REJECTION_REPORT_SQL", ["action", "reason"]),
    ("reserve_orders", "RESERVE_ORDERS_SQL", ["order_id"]),
    ("release_orders", "RELEASE_ORDERS_SQL", ["order_id"]),
    ("pay_orders", "PAY_ORDERS_SQL", ["order_id"]),
    ("cancel_orders", "CANCEL_ORDERS_SQL", ["order_id"]),
    ("delete_orders", "DELETE_ORDERS_SQL", ["order_id"]),
    ("order_status_flags", "ORDER_STATUS_FLAGS_SQL", ["order_id"]),
    ("delivery_candidates", "DELIVERY_CANDIDATES_SQL", ["order_id"]),
    ("reserved_stock_by_product", "RESERVED_STOCK_BY_PRODUCT_SQL", ["product_id"]),
    ("client_order_summary", "CLIENT_ORDER_SUMMARY_SQL", ["organization_id"]),
    ("recompute_item_totals", "RECOMPUTE_ITEM_TOTALS_SQL", ["item_id"]),
    ("stale_item_totals", "STALE_ITEM_TOTALS_SQL", ["item_id"]),
    ("quote_pages", "QUOTE_PAGES_SQL", ["order_id", "line_no"]),
    ("replay_order_commands", "REPLAY_ORDER_COMMANDS_SQL", ["order_id"]),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name, constant, key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_order_query_matches_sql(spark, request, which, name, constant, key):
    from oracle import compare, duckdb_frame
    from shelfscope.operators import orders_sql
    from shelfscope.plans import orders as order_plans
    from shelfscope.plans import quotes as quote_plans

    folder = request.getfixturevalue(which)
    fn = getattr(order_plans, name, None) or getattr(quote_plans, name)
    got = fn(spark, folder).toPandas()
    assert compare(got, duckdb_frame(getattr(orders_sql, constant), folder), key) == []
