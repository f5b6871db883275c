"""On-sale shares and the purchase correction: worked cases on rows made up for the test."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.config import Period
from shelfscope.operators import procurement, sale
from shelfscope.sources.tables import Tables

DAY = Period(datetime(2024, 1, 1), datetime(2024, 1, 2))
SHIFTED = Period(datetime(2024, 1, 1, 0, 30), datetime(2024, 1, 2, 0, 30))


def _df(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _sale_tables(spark, periods, ab_samples):
    products = [dict(product_id=10, name="p", country_code="RU", gtd_required=False, price_valid_until=datetime(2025, 1, 1), created_at=datetime(2023, 1, 1))]
    orgs = [dict(organization_id=s, kind="STORE", title="s", status="ACTIVE", created_at=datetime(2023, 1, 1)) for s in (1, 2)]
    orgs.append(dict(organization_id=9, kind="PROVIDER", title="v", status="ACTIVE", created_at=datetime(2023, 1, 1)))
    items = [dict(item_id=101, product_id=10, store_id=1, provider_id=9, is_active=True)]
    hubs = [dict(hub_product_id=500, product_id=10, provider_id=9, is_active=True)]
    sp = [dict(item_id=101, start_ts=s, end_ts=e) for s, e in periods]
    samples = [dict(item_id=101, ts=datetime(2024, 1, 1, 6) + (datetime(2024, 1, 1, 0, 15) - datetime(2024, 1, 1)) * i, ab=True, instant=False) for i in range(ab_samples)]
    return Tables.of(
        spark,
        products=_df(spark, products, schemas.PRODUCTS),
        organizations=_df(spark, orgs, schemas.ORGANIZATIONS),
        store_items=_df(spark, items, schemas.STORE_ITEMS),
        hub_products=_df(spark, hubs, schemas.HUB_PRODUCTS),
        sale_periods=_df(spark, sp, schemas.SALE_PERIODS),
        sale_samples=_df(spark, samples, schemas.SALE_SAMPLES),
    )


def _pv(spark, periods, samples, period=DAY, corrected=False):
    r = sale.sale_availability(_sale_tables(spark, periods, samples), period, corrected=corrected).collect()[0]
    return r.pv_ab, r.pv


def H(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


@pytest.mark.parametrize(
    "periods, samples, period, expected",
    [
        ([(H(6), H(18))], 12, DAY, (25.0, 18.75)),
        ([(H(6), H(18))], 0, DAY, (25.0, None)),
        ([(datetime(2023, 12, 31, 12), None)], 12, DAY, (50.0, 43.75)),
        ([(datetime(2023, 12, 31, 12), datetime(2024, 1, 2))], 12, DAY, (0.0, 0.0)),
        ([(datetime(2023, 12, 31, 12), None)], 12, SHIFTED, (0.0, 0.0)),
        ([(datetime(2024, 1, 2, 0, 15), None)], 12, SHIFTED, (-0.52, 0.0)),
        ([(H(0), datetime(2024, 1, 2)), (H(6), H(18))], 12, DAY, (75.0, 68.75)),
    ],
)
def test_pv_cases(spark, periods, samples, period, expected):
    pv_ab, pv = _pv(spark, periods, samples, period)
    assert pv_ab == pytest.approx(expected[0])
    assert pv == (pytest.approx(expected[1]) if expected[1] is not None else None)


def test_pv_corrected_counts_no_samples_as_zero(spark):
    assert _pv(spark, [(H(6), H(18))], 0, corrected=True) == (25.0, 25.0)


def _k_tables(spark, supply, psb_case, pwo, rpr, shelf):
    """A product whose week has the given supply rate, gate inputs and shelf life; availability
    comes from a made-up log giving the wanted psb over the procurement week."""
    lines = [] if supply is None else [dict(line_id=1, fact=float(supply), nominal=100.0, package_count=1.0, count_original=None)]
    wm = [dict(product_id=10, week_start=date(2024, 4, 15), rpr=rpr, pwo=pwo, supply=lines)]
    unit, life = shelf if shelf else (None, None)
    products = [dict(product_id=10, name="p", country_code="RU", gtd_required=False, shelf_life=life, shelf_life_unit=unit,
                     price_valid_until=datetime(2025, 1, 1), created_at=datetime(2023, 1, 1))]
    return Tables.of(
        spark,
        weekly_metrics=_df(spark, wm, schemas.WEEKLY_METRICS),
        products=_df(spark, products, schemas.PRODUCTS),
    )


def _k(spark, supply, psb, pwo, rpr, shelf):
    t = _k_tables(spark, supply, psb, pwo, rpr, shelf)
    inputs = procurement.procurement_inputs(t, date(2024, 4, 22)).drop("psb").withColumn("psb", F.lit(psb).cast("double"))
    t._memo[("procurement_inputs", date(2024, 4, 22))] = inputs
    return procurement.procurement_correction(t, date(2024, 4, 22)).collect()[0].k


@pytest.mark.parametrize(
    "supply, psb, pwo, rpr, shelf, k",
    [
        (90, 60, 10.0, 0.0, (10, 10.0), 1.5),
        (90, 60, 15.0, 200.0, (10, 10.0), 1.5),
        (90, 60, 15.0, 199.0, (10, 10.0), 1.0),
        (100, 20, 5.0, 0.0, (11, 89.0), 2.0),
        (100, 20, 5.0, 0.0, (11, 90.0), 2.5),
        (100, 20, 5.0, 0.0, (9, 1.0), 3.0),
        (None, 20, 5.0, 0.0, None, 3.5),
        (90, 0, 5.0, 0.0, (10, 10.0), 1.0),
        (90, None, 5.0, 0.0, (10, 10.0), None),
        (50, 100, 5.0, 0.0, (10, 10.0), 0.5),
        (90, 60, None, 500.0, (10, 10.0), 1.0),
    ],
)
def test_k_cases(spark, supply, psb, pwo, rpr, shelf, k):
    got = _k(spark, supply, psb, pwo, rpr, shelf)
    assert got == (pytest.approx(k) if k is not None else None)


def test_statement_text(spark, sf):
    rows = procurement.procurement_correction(Tables(spark, sf), date(2024, 4, 22)).collect()
    for r in rows:
        if r.k is None:
            assert r.request is None
        else:
            assert r.request.startswith("update hub_products set correction_coef = ")
            assert r.request.endswith(f" where product_id = {r.product_id};")
            assert abs(float(r.request.split("= ")[1].split(" ")[0]) - r.k) <= 5e-7



def test_a_missing_bound_filters_nothing(spark, sf):
    from shelfscope.plans import availability

    rows = lambda *bounds: {tuple(r)[:5]: (r.start_ts, r.end_ts) for r in availability.sale_intervals(spark, sf, *bounds).collect()}
    start, end = datetime(2024, 4, 15), datetime(2024, 4, 22)
    everything = rows(None, None)
    assert all(cut == key[3:5] for key, cut in everything.items()) and any(cut[1] is None for cut in everything.values())
    assert rows(start, None) == {k: v for k, v in everything.items() if v[0] >= start}
    until = {k: (s, end if s < end and (e is None or e > end) else e) for k, (s, e) in everything.items()}
    assert rows(None, end) == {k: v for k, v in until.items() if v[1] is not None and v[1] <= end}
    assert 0 < len(rows()) < len(everything)
