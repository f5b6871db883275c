"""Approximate statistics meet their stated error bounds against exact computations."""

import math

from shelfscope.config import DEFAULT_PERIOD
from shelfscope.operators import stock
from shelfscope.plans import availability, quality
from shelfscope.sources.tables import Tables


def _rank_ok(values, v, q, slack):
    """``v`` is a value from ``values`` and one of its ranks lies within ``slack`` of ceil(q * n)."""
    target = math.ceil(q * len(values))
    lowest_rank = sum(1 for x in values if x < v) + 1
    highest_rank = sum(1 for x in values if x <= v)
    return v in values and lowest_rank - slack <= target <= highest_rank + slack


def test_psb_quantiles_within_rank_bound(spark, sf):
    exact = [r.psb for r in stock.stock_availability(Tables(spark, sf), DEFAULT_PERIOD).collect()]
    for r in availability.approx_psb_quantiles(spark, sf).collect():
        assert _rank_ok(exact, r.psb, r.q, 0.01 * len(exact))


def test_episode_quantiles_within_rank_bound(spark, sf):
    from datetime import datetime

    episodes = stock.stockout_episodes(Tables(spark, sf), datetime(2024, 4, 29)).collect()
    by_store = {}
    for e in episodes:
        by_store.setdefault(e.store_id, []).append(e.hours)
    rows = quality.approx_stockout_duration_quantiles(spark, sf).collect()
    assert {r.store_id for r in rows} == set(by_store)
    for r in rows:
        values = by_store[r.store_id]
        assert _rank_ok(values, r.hours, r.q, 0.01 * len(values) + 1)


def test_daily_listings_within_five_percent(spark, sf):
    s = spark.read.parquet(f"{sf}/sale_samples.parquet")
    exact = {r.day: r.n for r in s.selectExpr("to_date(ts) AS day", "item_id").distinct().groupBy("day").count().withColumnRenamed("count", "n").collect()}
    got = {r.day: r.listings for r in quality.approx_daily_sampled_listings(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
