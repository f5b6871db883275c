"""Assortment, procurement, batch, quote and corrected-report queries against DuckDB statements of their definitions."""

import pytest

from oracle import compare, duckdb_frame
from shelfscope.operators import procurement_sql as S
from shelfscope.plans import  procurement


@pytest.mark.parametrize(
    "name, sql, key",
    [
        ("batch_intake_stream", S.BATCH_INTAKE_STREAM_SQL, ["batch_id"]),
        ("stock_level_stream", S.STOCK_LEVEL_STREAM_SQL, ["series", "product_id", "store_id"]),
    ],
)
def test_stream_final_table_matches_sql(spark, sf, name, sql, key):
    from shelfscope.plans import streams

    got = getattr(streams, name)(spark, sf).toPandas()
    assert compare(got, duckdb_frame(sql, sf), key) == []
