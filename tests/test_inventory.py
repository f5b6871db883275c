"""Laws of the stock planning reports, on regular rows and with large keys cut into parts."""

from datetime import datetime
from decimal import Decimal

import pytest
from oracle import compare, duckdb_frame
from pyspark.sql import functions as F

from shelfscope.operators import availability_sql, inventory, planning_sql, procurement_sql
from shelfscope.operators.batches import batches_in_stock
from shelfscope.plans import availability, report_functions
from shelfscope.sources.tables import Tables

AT = datetime(2024, 4, 29)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_reports_do_not_depend_on_cut_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder, large_key=3)
    for got, sql, key in (
        (inventory.allocate_batches(t, AT), procurement_sql.ALLOCATE_BATCHES_SQL, ["item_id", "batch_id"]),
        (inventory.stock_cover_days(t, AT), availability_sql.STOCK_COVER_DAYS_SQL, ["series", "product_id", "store_id"]),
        (inventory.expected_write_offs(t, AT), planning_sql.EXPECTED_WRITE_OFFS_SQL, ["batch_id"]),
    ):
        assert compare(got.toPandas(), duckdb_frame(sql, folder), key) == []


def test_allocations_add_up(spark):
    # Made-up orders and batches: one product with too little stock, one with none.
    orders = spark.createDataFrame(
        [(1, "PAID", datetime(2024, 4, 2)), (2, "CONFIRMED", datetime(2024, 4, 1)), (3, "DRAFT", datetime(2024, 3, 1))],
        "order_id long, status string, created_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(10, 1, 7, Decimal("4.5")), (11, 2, 7, Decimal("3")), (12, 2, 8, Decimal("1")), (13, 3, 7, Decimal("9")), (14, 1, 7, Decimal("0"))],
        "item_id long, order_id long, product_id long, amount decimal(14,3)",
    )
    forms = spark.createDataFrame(
        [(1, "7", "2", ""), (2, "7", "2,5", "2024-06-01"), (3, " 7 ", "2.5", "2024-06-01"), (4, "7", "1", "2024-04-28")],
        "batch_id long, product string, amount string, product_expired_at string",
    ).withColumns({"organization": F.lit("5"), "storage": F.lit("6"), "status": F.lit("IN_STOCK")})
    known = spark.createDataFrame([(7, False), (8, False)], "product_id long, gtd_required boolean")
    parties = spark.createDataFrame([(5, "PROVIDER", "ACTIVE"), (6, "STORE", None)], "organization_id long, kind string, status string")
    full = {"sales_orders": orders, "order_items": lines, "raw_batches": forms, "products": known, "organizations": parties}
    from shelfscope.schemas import TABLES

    for name, df in full.items():
        full[name] = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in TABLES[name].fields if f.name not in df.columns})
    got = {(r.item_id, r.batch_id): r.amount for r in inventory.allocate_batches(Tables.of(spark, **full), AT).collect()}
    assert got == {
        (11, 3): Decimal("2.5"), (11, 1): Decimal("0.5"), (10, 1): Decimal("1.5"), (10, None): Decimal("3"), (12, None): Decimal("1"),
    }


def test_booked_stock_is_all_there(spark, sf):
    t = Tables(spark, sf)
    rows = inventory.stock_reconciliation(t, AT)
    booked = rows.agg(F.sum("booked")).first()[0]
    assert booked == batches_in_stock(t).agg(F.sum("amount")).first()[0]


def test_a_repeated_level_changes_no_cover(spark, sf):
    t = Tables(spark, sf)
    before = {tuple(r) for r in inventory.stock_cover_days(t, AT).collect()}
    log = t.stock_log
    again = log.filter(log.ts < F.lit("2024-04-29").cast("timestamp_ntz")).groupBy("item_id", "hub_product_id").agg(F.max_by(F.struct(*log.columns), "log_id").alias("r"))
    again = again.select("r.*").filter(F.col("item_id").isNotNull()).withColumn("log_id", F.col("log_id") + F.lit(10**12))
    one_listing = t.store_items.groupBy("product_id", "store_id").agg(F.count("*").alias("n"), F.min("item_id").alias("item_id")).filter("n = 1")
    longer = log.unionByName(again.join(one_listing.select("item_id"), "item_id", "left_semi"))
    t2 = Tables.of(spark, stock_log=longer, store_items=t.store_items, hub_products=t.hub_products, products=t.products)
    assert {tuple(r) for r in inventory.stock_cover_days(t2, AT).collect()} == before


def test_report_functions_take_any_period(spark, sf):
    report_functions.register_report_functions(spark, sf)
    call = "SELECT * FROM {}(TIMESTAMP_NTZ'{}', TIMESTAMP_NTZ'{}')"
    for start, end in (("2024-04-15 00:00:00", "2024-04-22 00:00:00"), ("2024-03-05 07:30:00", "2024-03-07 18:45:10")):
        for name in ("stock_availability", "sale_availability"):
            want = getattr(availability, name)(spark, sf, start, end).toPandas()
            assert compare(spark.sql(call.format(name, start, end)).toPandas(), want, ["product_id"]) == []
        rows = spark.sql(call.format("sale_stock_mismatch", start, end)).collect()
        length = (datetime.fromisoformat(end) - datetime.fromisoformat(start)).total_seconds()
        assert rows and all(abs(sum(r[2:]) - length) < 1e-3 for r in rows)
    with pytest.raises(Exception, match="from_ts < to_ts"):
        spark.sql(call.format("sale_stock_mismatch", "2024-04-22", "2024-04-22")).collect()


def test_cutting_a_sale_period_changes_no_mismatch(spark, sf, tmp_path):
    want = {tuple(r) for r in report_functions.sale_stock_mismatch(spark, sf).collect()}
    t = Tables(spark, sf)
    cut = F.lit("2024-04-17 05:00:00").cast("timestamp_ntz")
    sp = t.sale_periods
    crossing = (sp.start_ts < cut) & (F.coalesce(sp.end_ts, F.lit("2100-01-01").cast("timestamp_ntz")) > cut)
    halves = sp.filter(crossing)
    cut_up = sp.filter(~crossing).unionByName(halves.withColumn("end_ts", cut)).unionByName(halves.withColumn("start_ts", cut))
    for name in ("products", "organizations", "store_items", "hub_products", "stock_log", "sale_samples"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    cut_up.unionByName(halves.withColumn("end_ts", cut)).write.parquet(f"{tmp_path}/sale_periods.parquet")
    assert {tuple(r) for r in report_functions.sale_stock_mismatch(spark, str(tmp_path)).collect()} == want
