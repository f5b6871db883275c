"""The outage forecast on held-out weeks."""

from datetime import date, timedelta

from shelfscope.operators.forecast import brier_score, stockout_risk, weekly_outcomes
from shelfscope.sources.tables import Tables


def test_forecast_beats_a_coin_on_held_out_weeks(spark, sf):
    starts = [date(2024, 3, 4) + timedelta(days=7 * i) for i in range(8)]
    outcomes = weekly_outcomes(Tables(spark, sf), starts).cache()
    for target in starts[-2:]:
        forecast = stockout_risk(outcomes, target)
        rows = forecast.collect()
        assert rows and all(0.0 <= r.joint_outage_risk <= 1.0 for r in rows)
        score = brier_score(forecast, outcomes).collect()[0]
        assert score.pairs > 0
        assert score.model < score.coin
    outcomes.unpersist()
