"""Quality profiles and list positions against brute-force versions."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfscope.operators import batches, quality
from shelfscope.sources.tables import Tables

FAR = pd.Timestamp("9999-12-31")


def _brute_periods(folder):
    df = pq.read_table(f"{folder}/sale_periods.parquet").to_pandas()
    out = {}
    for item, g in df.groupby("item_id"):
        d = g.drop_duplicates()
        rows = list(d.itertuples(index=False))
        usable = [r for r in rows if pd.isna(r.end_ts) or r.end_ts > r.start_ts]
        over = 0
        for i, r in enumerate(usable):
            re = FAR if pd.isna(r.end_ts) else r.end_ts
            for j, q in enumerate(usable):
                qe = FAR if pd.isna(q.end_ts) else q.end_ts
                if i != j and r.start_ts < qe and q.start_ts < re:
                    over += 1
                    break
        out[item] = dict(
            periods=len(d), repeated=len(g) - len(d), open_periods=int(d.end_ts.isna().sum()),
            reversed=int((d.end_ts < d.start_ts).sum()), empty=int((d.end_ts == d.start_ts).sum()), overlapping=over,
        )
    return out


@pytest.mark.parametrize("large_key", [2_000_000, 50])
def test_sale_period_quality_matches_pairwise(spark, odd, large_key):
    t = Tables(spark, odd, large_key=large_key)
    got = {r.item_id: {k: v for k, v in r.asDict().items() if k != "item_id"} for r in quality.sale_period_quality(t).collect()}
    assert got == _brute_periods(odd)


def test_lookup_positions_match_a_sort(spark, sf):
    got = batches.batch_lookup_lists(Tables(spark, sf)).toPandas()
    for kind, g in got.groupby("kind"):
        ordered = sorted(g.itertuples(index=False), key=lambda r: (r.title.encode("utf-8"), r.id))
        assert [r.list_position for r in ordered] == list(range(1, len(ordered) + 1))


def test_stock_log_quality_counts(spark, odd):
    rows = quality.stock_log_quality(Tables(spark, odd)).collect()
    raw = pq.read_table(f"{odd}/stock_log.parquet").num_rows
    assert sum(r.row_count for r in rows) == raw
    assert all(r.repeated >= 0 and r.late >= 0 for r in rows)
