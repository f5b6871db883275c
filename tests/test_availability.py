"""Stock availability against an independent SQL statement, hot-key buckets and worked cases."""

from datetime import datetime
import pytest
from pyspark.sql import Row

from oracle import compare, duckdb_frame
from shelfscope.config import DEFAULT_PERIOD, Period
from shelfscope.operators import stock
from shelfscope.sources.tables import Tables

from oracle import compare_multiset
from shelfscope.operators import availability_sql as A
from shelfscope.plans import availability as plans

SQL_CASES = [
    ("stock_level_intervals", A.STOCK_LEVEL_INTERVALS_SQL, ["log_id"]),
    ("store_stockouts", A.STORE_STOCKOUTS_SQL, ["log_id"]),
    ("hub_stockouts", A.HUB_STOCKOUTS_SQL, ["product_id", "start_ts", "end_ts"]),
    ("stock_as_of", A.STOCK_AS_OF_SQL, ["product_id", "store_id"]),
    ("fill_missing_stockouts", A.FILL_MISSING_STOCKOUTS_SQL, ["product_id", "store_id", "side"]),
    ("clip_outage_intervals", A.CLIP_OUTAGE_INTERVALS_SQL, None),
    ("joint_stockout_time", A.JOINT_STOCKOUT_TIME_SQL, ["product_id", "store_id"]),
    ("store_availability", A.STORE_AVAILABILITY_SQL, ["product_id", "store_id"]),
    ("hub_store_outage_split", A.HUB_STORE_OUTAGE_SPLIT_SQL, ["product_id", "store_id"]),
    ("top_joint_outage_products", A.TOP_JOINT_OUTAGE_PRODUCTS_SQL, ["rank_no"]),
    ("stock_availability", A.STOCK_AVAILABILITY_SQL, ["product_id"]),
    ("sale_intervals", A.SALE_INTERVALS_SQL, ["item_id", "orig_start_ts", "orig_end_ts"]),
    ("store_sale_share", A.STORE_SALE_SHARE_SQL, ["product_id", "store_id"]),
    ("snapshot_share", A.SNAPSHOT_SHARE_SQL, ["product_id", "store_id"]),
    ("network_snapshot_share", A.NETWORK_SNAPSHOT_SHARE_SQL, ["product_id"]),
    ("sale_availability", A.SALE_AVAILABILITY_SQL, ["product_id"]),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name, sql, key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_query_matches_sql(spark, request, which, name, sql, key):
    folder = request.getfixturevalue(which)
    got = getattr(plans, name)(spark, folder).toPandas()
    want = duckdb_frame(sql, folder)
    assert (compare(got, want, key) if key else compare_multiset(got, want)) == []


def test_cutting_hot_keys_changes_nothing(spark, sf):
    plain = stock.stock_availability(Tables(spark, sf), DEFAULT_PERIOD).toPandas()
    t = Tables(spark, sf, large_key=300)
    assert stock.series_cuts(t) is not None and stock.product_cuts(t) is not None
    bucketed = stock.stock_availability(t, DEFAULT_PERIOD).toPandas()
    assert compare(bucketed, plain, ["product_id"]) == []


def test_each_task_sorts_a_fixed_share_of_the_log(spark, sf, monkeypatch):
    monkeypatch.setattr(stock, "TASK_ROWS", 2000)
    t = Tables(spark, sf)
    assert stock.level_changes(t).rdd.getNumPartitions() == -(-t.stock_log.count() // 2000)


def test_a_log_with_hot_keys_is_sorted_once(spark, sf):
    changes = stock.level_changes(Tables(spark, sf, large_key=300))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [lag(") == 1


def test_psb_rejects_empty_period():
    with pytest.raises(ValueError):
        Period(datetime(2024, 4, 22), datetime(2024, 4, 15))


def test_psb_bounds_and_law(spark, sf):
    t = Tables(spark, sf)
    psb = {r.product_id: r.psb for r in stock.stock_availability(t, DEFAULT_PERIOD).collect()}
    per_store = stock.store_availability(t, DEFAULT_PERIOD).collect()
    n = spark.read.parquet(f"{sf}/organizations.parquet").filter("kind = 'STORE' AND status = 'ACTIVE'").count()
    sums, pairs = {}, {}
    for r in per_store:
        sums[r.product_id] = sums.get(r.product_id, 0.0) + r.psb_store
        pairs[r.product_id] = pairs.get(r.product_id, 0) + 1
    for p, value in psb.items():
        assert value <= 100.0
        assert value == pytest.approx((sums[p] + 100.0 * (n - pairs[p])) / n, abs=1e-9)


# Worked cases: one day, two active stores, threshold 1 (counted goods), made up for the test.
DAY = Period(datetime(2024, 1, 1), datetime(2024, 1, 2))


def _tables(spark, store_rows, hub_rows, listed_in=(1,), weight=None, unit=None, dim=2):
    products = [Row(product_id=10, name="p", code=None, vat=None, country_code="RU", gtd_required=False, deleted=None,
                    internal_type_id=None, shelf_life=None, shelf_life_unit=None, package_price=None,
                    price_valid_until=datetime(2025, 1, 1), created_at=datetime(2023, 1, 1))]
    orgs = [Row(organization_id=s, kind="STORE", title=f"s{s}", tax_number=None, status="ACTIVE", created_at=datetime(2023, 1, 1)) for s in (1, 2)]
    items = [Row(item_id=100 + s, product_id=10, store_id=s, provider_id=9, unit_id=unit, dimension_type=dim, weight=weight,
                 is_active=True, in_sellout=None) for s in listed_in]
    hubs = [Row(hub_product_id=500, product_id=10, provider_id=9, is_active=True, is_actual=True, dimension_type=2,
                unit_id=None, weight=None, correction_coef=None)]
    log = []
    for i, (store, hour, level) in enumerate(store_rows):
        log.append(Row(log_id=1000 + i, item_id=100 + store, hub_product_id=None, ts=datetime(2024, 1, 1, hour), level=level, type_id=None))
    for i, (hour, level) in enumerate(hub_rows):
        log.append(Row(log_id=2000 + i, item_id=None, hub_product_id=500, ts=datetime(2024, 1, 1, hour), level=level, type_id=None))
    from shelfscope import schemas

    def df(rows, schema):
        return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)

    return Tables.of(
        spark,
        products=df(products, schemas.PRODUCTS),
        organizations=df(orgs, schemas.ORGANIZATIONS),
        store_items=df(items, schemas.STORE_ITEMS),
        hub_products=df(hubs, schemas.HUB_PRODUCTS),
        stock_log=df(log, schemas.STOCK_LOG),
    )


def _psb(spark, *args, corrected=False, **kw):
    rows = stock.stock_availability(_tables(spark, *args, **kw), DAY, corrected=corrected).collect()
    return rows[0].psb


def test_case_store_and_hub_overlap(spark):
    assert _psb(spark, [(1, 6, 0.0), (1, 18, 5.0)], [(0, 5.0), (12, 0.0)]) == pytest.approx(87.5)


def test_case_store_out_hub_stocked(spark):
    assert _psb(spark, [(1, 0, 0.0)], [(0, 5.0)]) == 100.0


def test_case_disjoint_outages(spark):
    assert _psb(spark, [(1, 6, 0.0), (1, 12, 5.0)], [(0, 5.0), (12, 0.0), (18, 5.0)]) == 100.0


def test_case_no_hub_history(spark):
    assert _psb(spark, [(1, 6, 0.0), (1, 18, 5.0)], []) == pytest.approx(75.0)


def test_case_nothing_known_is_exactly_zero(spark):
    assert _psb(spark, [], [], listed_in=(1, 2)) == 0.0


def test_case_hub_reached_through_store(spark):
    assert _psb(spark, [], [(0, 5.0)]) == pytest.approx(50.0)
    assert _psb(spark, [], [(0, 5.0)], corrected=True) == 100.0


def test_case_hub_outage_without_store_history(spark):
    assert _psb(spark, [], [(0, 5.0), (12, 0.0), (18, 5.0)]) == pytest.approx(87.5)


def test_case_weighed_item_threshold(spark):
    # 500 g item: threshold 0.5; level 0.5 then 0.4 from noon; hub out all day.
    assert _psb(spark, [(1, 0, 0.5), (1, 12, 0.4)], [(0, 0.0)], weight=500.0, unit=2, dim=1) == pytest.approx(75.0)


def test_splitting_a_log_row_changes_nothing(spark):
    base = _psb(spark, [(1, 6, 0.0), (1, 18, 5.0)], [(0, 5.0), (12, 0.0)])
    split = _psb(spark, [(1, 6, 0.0), (1, 9, 0.0), (1, 18, 5.0)], [(0, 5.0), (12, 0.0)])
    assert split == base


def test_last_readings_do_not_sort_the_log(spark):
    t = _tables(spark, [(1, 6, 3.0), (1, 18, None)], [(0, 5.0), (12, 0.0)])
    last = stock.stock_as_of(t, DAY.end)
    assert [tuple(r) for r in last.collect()] == [(10, 1, None, datetime(2024, 1, 1, 18), 0.0, datetime(2024, 1, 1, 12))]
    assert "SortAggregate" not in last._jdf.queryExecution().executedPlan().toString()
