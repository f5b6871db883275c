"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd

TABLE_NAMES = (
    "products", "organizations", "store_items", "hub_products", "stock_log", "sale_periods",
    "sale_samples", "weekly_metrics", "sales_orders", "order_items", "order_commands", "raw_batches",
)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)) and type(v).__name__ != "ndarray":
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, dict)) or isinstance(b, (list, dict)):
        return a == b
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return str(a) == str(b)
    if isinstance(a, str) or isinstance(b, str):
        return str(a) == str(b)
    return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)


def compare(spark_rows: pd.DataFrame, oracle: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9) -> list[str]:
    """Differences between two frames matched on ``key``; empty when they agree."""
    problems: list[str] = []
    cols = [c for c in spark_rows.columns]
    missing = [c for c in cols if c not in oracle.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    if len(spark_rows) != len(oracle):
        problems.append(f"row counts differ: spark {len(spark_rows)} oracle {len(oracle)}")
    left = {tuple(_norm(r[k]) for k in key): r for _, r in spark_rows.iterrows()}
    right = {tuple(_norm(r[k]) for k in key): r for _, r in oracle.iterrows()}
    for k in sorted(set(left) | set(right), key=str):
        if k not in left or k not in right:
            problems.append(f"key {k} only in {'spark' if k in left else 'oracle'}")
            continue
        for c in cols:
            a, b = _norm(left[k][c]), _norm(right[k][c])
            if not _close(a, b, rel, abs_):
                problems.append(f"key {k} column {c}: spark {a!r} oracle {b!r}")
        if len(problems) > 20:
            break
    return problems


def compare_multiset(spark_rows: pd.DataFrame, oracle: pd.DataFrame) -> list[str]:
    """Differences between two keyless frames compared as multisets of exact rows."""
    cols = list(spark_rows.columns)
    if any(c not in oracle.columns for c in cols):
        return [f"oracle lacks columns {[c for c in cols if c not in oracle.columns]}"]
    left = sorted(tuple(str(_norm(v)) for v in row) for row in spark_rows[cols].itertuples(index=False))
    right = sorted(tuple(str(_norm(v)) for v in row) for row in oracle[cols].itertuples(index=False))
    if left == right:
        return []
    return [f"multisets differ: spark {len(left)} rows, oracle {len(right)} rows"]
