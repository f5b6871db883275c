"""Batch jobs write their outputs to new folders and the outputs read back consistently."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import batches, orders, procurement, quotes


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"


def test_weekly_correction_job(spark, sf, out):
    paths = procurement.run_weekly_correction(spark, sf, output=out)
    factors = spark.read.parquet(paths["corrections"])
    lines = spark.read.text(paths["statements"])
    assert lines.count() == factors.filter(F.col("k").isNotNull()).count()
    hub = spark.read.parquet(paths["hub_products"])
    assert hub.count() == spark.read.parquet(f"{sf}/hub_products.parquet").count()
    again = procurement.apply_corrections(spark, sf).toPandas().sort_values("hub_product_id").reset_index(drop=True)
    assert hub.toPandas().sort_values("hub_product_id").reset_index(drop=True).equals(again)


def test_apply_order_commands_job(spark, sf, out):
    paths = orders.run_apply_order_commands(spark, sf, output=out)
    new_orders = spark.read.parquet(paths["sales_orders"])
    assert new_orders.count() == spark.read.parquet(f"{sf}/sales_orders.parquet").count()
    rejected = spark.read.parquet(paths["rejected"])
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    items = spark.read.parquet(paths["order_items"])
    reserved = orders.reserve_orders(spark, sf).select("order_id")
    assert items.join(reserved, "order_id").filter(F.col("status") != "RESERVE").count() == 0
    assert items.join(reserved, "order_id").filter(F.col("amount") == 0).count() == 0


def test_export_quotes_job(spark, sf, out):
    paths = quotes.run_export_quotes(spark, sf, fmt="csv", output=out)
    lines = spark.read.option("header", "true").csv(paths["lines"])
    assert lines.count() == spark.read.parquet(f"{sf}/order_items.parquet").count()
    assert spark.read.option("header", "true").csv(paths["totals"]).count() == spark.read.parquet(f"{sf}/sales_orders.parquet").count()


def test_stock_batch_intake_job(spark, sf, out):
    paths = batches.run_stock_batch_intake(spark, sf, output=out)
    verdicts = spark.read.parquet(paths["verdicts"])
    loaded = spark.read.parquet(paths["batches"])
    quarantined = spark.read.parquet(paths["quarantine"])
    assert loaded.count() == verdicts.filter("valid").count()
    assert quarantined.count() == verdicts.filter("NOT valid").count()
    assert "errors" in quarantined.columns and "product" in quarantined.columns


def test_apply_item_changes_job(spark, sf, out):
    paths = orders.run_apply_item_changes(spark, sf, output=out)
    items = spark.read.parquet(paths["order_items"])
    assert items.select("item_id").distinct().count() == items.count()
    changed = orders.apply_item_changes(spark, sf)
    assert changed.join(items, "item_id", "left_anti").count() == 0


def test_availability_report_job(spark, sf, out):
    from shelfscope.plans import availability

    paths = availability.run_availability_reports(spark, sf, "2024-04-15", "2024-04-22", output=out)
    assert spark.read.parquet(paths["stock_availability"]).count() == availability.stock_availability(spark, sf).count()
    assert spark.read.parquet(paths["sale_availability"]).count() == availability.sale_availability(spark, sf).count()
    with pytest.raises(ValueError):
        availability.run_availability_reports(spark, sf, "2024-04-22", "2024-04-15", output=out + "-empty")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (orders.carry_out_reserves, orders.reserve_orders),
        (orders.carry_out_confirms, orders.confirm_orders),
        (orders.updated_orders, orders.apply_order_commands),
        (orders.changed_items, orders.apply_item_changes),
        (quotes.exported_quotes, quotes.export_quotes),
        (batches.taken_in_batches, batches.stock_batch_intake),
        (procurement.weekly_statements, procurement.correction_statements),
    ],
)
def test_jobs_read_back_what_the_queries_return(spark, sf, job, query):
    got, want = job(spark, sf), query(spark, sf)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_job_of_one_action_leaves_other_orders_alone(spark, sf, out):
    paths = orders.run_apply_order_commands(spark, sf, output=out, action="pay")
    paid = {r.order_id for r in orders.pay_orders(spark, sf).collect()}
    before = {r.order_id: r.status for r in spark.read.parquet(f"{sf}/sales_orders.parquet").collect()}
    after = {r.order_id: r.status for r in spark.read.parquet(paths["sales_orders"]).collect()}
    assert paid and {o for o in after if after[o] != before[o]} == paid
