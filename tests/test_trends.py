"""Multi-period plans agree with the single-period operators they generalise."""

from datetime import date, datetime, timedelta

import pytest

from oracle import compare
from shelfscope.config import Period
from shelfscope.operators import procurement
from shelfscope.sources.tables import Tables

PERIODS = [
    Period(datetime(2024, 3, 4), datetime(2024, 3, 5)),
    Period(datetime(2024, 4, 3), datetime(2024, 4, 4)),
    Period(datetime(2024, 4, 15), datetime(2024, 4, 22)),
    Period(datetime(2024, 4, 14, 21), datetime(2024, 4, 21, 21)),
]


def test_correction_history_equals_weekly_runs(spark, sf):
    as_ofs = [date(2024, 4, 15), date(2024, 4, 22)]
    hist = procurement.correction_history(Tables(spark, sf), as_ofs).toPandas()
    for a in as_ofs:
        single = procurement.procurement_correction(Tables(spark, sf), a).select("product_id", "k").toPandas()
        part = hist[hist.week_start == (a - timedelta(days=7))].drop(columns=["week_start"])
        assert compare(part, single, ["product_id"]) == []
