"""Physical plan properties: no Python in batch plans, no unbounded cartesian products,
filters reaching the parquet scans."""

import pytest

from shelfscope.plans import availability, batches, orders, procurement, quotes

BATCH_QUERIES = [
    availability.stock_availability,
    availability.sale_availability,
    procurement.procurement_correction,
    orders.replay_order_commands,
    orders.apply_order_commands,
    quotes.quote_totals,
    quotes.export_quotes,
    batches.stock_batch_intake,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_batch_plans_stay_in_the_jvm(spark, sf, fn):
    plan = _plan(fn(spark, sf))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # Cross joins only against broadcast one-row or period tables.
    assert "CartesianProduct" not in plan


def test_period_filter_reaches_the_sample_scan(spark, sf):
    plan = _plan(availability.snapshot_share(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sale_samples" in line]
    assert scan and all("GreaterThanOrEqual(ts" in line and "LessThan(ts" in line for line in scan)


def test_results_do_not_depend_on_the_session_zone(spark, sf):
    from shelfscope.plans import batches as batch_plans

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = batch_plans.clean_batches(spark, sf).orderBy("batch_id").collect()
        psb_utc = availability.stock_availability(spark, sf).orderBy("product_id").collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert batch_plans.clean_batches(spark, sf).orderBy("batch_id").collect() == utc
        assert availability.stock_availability(spark, sf).orderBy("product_id").collect() == psb_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_join_in_spark_sql(spark, sf):
    from shelfscope.plans import views

    got = {r.product_id: (r.psb, r.pv_ab, r.pv) for r in views.availability_overview(spark, sf).collect()}
    psb = {r.product_id: r.psb for r in availability.stock_availability(spark, sf).collect()}
    pv = {r.product_id: (r.pv_ab, r.pv) for r in availability.sale_availability(spark, sf).collect()}
    assert got == {p: (psb[p], *pv[p]) for p in psb}


def test_keyed_update_and_delete(spark):
    from shelfscope.operators.snapshots import keyed_delete, keyed_update

    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, s string, n int")
    changes = spark.createDataFrame([(2, None), (4, 40)], "id int, n int")
    assert sorted(keyed_update(df, changes, ["id"]).collect()) == [(1, "a", 10), (2, "b", None), (3, "c", 30)]
    assert sorted(r.id for r in keyed_delete(df, changes, ["id"]).collect()) == [1, 3]


def test_corrected_item_totals_refresh_vat_on_any_change(spark, sf):
    from shelfscope.operators import orders as order_ops
    from shelfscope.sources.tables import Tables

    t = Tables(spark, sf)
    kept = {r.item_id: r for r in order_ops.confirm_orders(t).collect()}
    fixed = {r.item_id: r for r in order_ops.confirm_orders(t, corrected=True).collect()}
    assert set(kept) == set(fixed)
    assert all(fixed[i]["sum"] == kept[i]["sum"] for i in kept)
