"""DuckDB statements of the planning queries, written from their definitions, for tests."""

from datetime import date, datetime, timedelta

from shelfscope.operators.availability_sql import PSB_TAIL, SALE_TAIL, STOCK_COVER_DAYS_SQL, sale_steps, stock_steps
from shelfscope.operators.procurement_sql import IN_STOCK_STEPS, correction_steps

# Batches are used up one by one: each is done when it is empty or expires, whichever comes first.
EXPECTED_WRITE_OFFS_SQL = IN_STOCK_STEPS.replace("WITH", "WITH RECURSIVE", 1) + f""",
use AS (SELECT product_id, sum(used) / 28.0 AS daily FROM ({STOCK_COVER_DAYS_SQL}) WHERE series = 'STORE' GROUP BY product_id),
queue AS (
    SELECT b.batch_id, b.product_id, b.expired_at, b.amount, coalesce(u.daily, 0) AS daily,
           epoch_us(b.expired_at - TIMESTAMP '2024-04-29' + TIMESTAMP '1970-01-01') / 86400e6 AS days,
           row_number() OVER (PARTITION BY b.product_id ORDER BY b.expired_at NULLS LAST, b.batch_id) AS n
    FROM in_stock b LEFT JOIN use u ON u.product_id = b.product_id
    WHERE b.amount > 0 AND (b.expired_at IS NULL OR b.expired_at > TIMESTAMP '2024-04-29')
),
steps AS (
    SELECT product_id, 0::BIGINT AS n, 0::DOUBLE AS done, NULL::BIGINT AS batch_id, 0::DOUBLE AS lost FROM queue WHERE n = 1
    UNION ALL
    SELECT q.product_id, q.n,
           CASE WHEN q.daily = 0 THEN coalesce(q.days, s.done) ELSE least(s.done + q.amount / q.daily, coalesce(q.days, 1e300)) END,
           q.batch_id,
           CASE WHEN q.days IS NULL THEN 0 ELSE greatest(q.amount - q.daily * (q.days - s.done), 0) END
    FROM steps s JOIN queue q ON q.product_id = s.product_id AND q.n = s.n + 1
)
SELECT q.batch_id, q.product_id, q.expired_at, q.amount, CASE WHEN s.lost < 0.001 THEN 0 ELSE s.lost END AS write_off
FROM queue q JOIN steps s ON s.batch_id = q.batch_id
"""

# Every draft is compared with every order that shares a product with it.
SUGGEST_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE amount > 0),
shared AS (
    SELECT d.order_id AS draft, o.order_id, count(*) AS n
    FROM held d JOIN sales_orders s ON s.order_id = d.order_id AND s.status = 'DRAFT'
    JOIN held o ON o.product_id = d.product_id AND o.order_id <> d.order_id
    GROUP BY ALL
)
SELECT x.draft AS order_id, row_number() OVER (PARTITION BY x.draft ORDER BY sum(x.n) DESC, p.product_id) AS rank_no,
       p.product_id, p.name, sum(x.n) AS score
FROM shared x JOIN held h ON h.order_id = x.order_id
JOIN products p ON p.product_id = h.product_id AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
WHERE NOT EXISTS (FROM held m WHERE m.order_id = x.draft AND m.product_id = p.product_id)
GROUP BY x.draft, p.product_id, p.name
QUALIFY rank_no <= 10
"""


def _measures(as_of: date) -> str:
    """psb and pv_ab per product over the week that ends 3 hours before ``as_of``."""
    end = datetime(as_of.year, as_of.month, as_of.day) - timedelta(hours=3)
    week = (end - timedelta(days=7)).isoformat(sep=" "), end.isoformat(sep=" ")
    return (
        f"SELECT s.product_id, s.psb, v.pv_ab FROM ({stock_steps(*week) + PSB_TAIL}) s "
        f"JOIN ({sale_steps(*week)}, {SALE_TAIL}) v ON v.product_id = s.product_id"
    )


def _effect(as_of: date) -> str:
    week = as_of - timedelta(days=7)
    pwo = "SELECT DISTINCT product_id, pwo FROM weekly_metrics WHERE pwo IS NOT NULL AND week_start = DATE"
    return f"""
SELECT DATE '{week}' AS week_start,
       CASE WHEN abs(k.k - 1) <= 1e-9 THEN 'KEPT' WHEN k.k > 1 THEN 'RAISED' ELSE 'LOWERED' END AS change,
       count(*) AS products, avg(b.psb) AS psb_before, avg(a.psb) AS psb_after, avg(b.pv_ab) AS pv_ab_before, avg(a.pv_ab) AS pv_ab_after,
       avg(w.pwo) FILTER (WHERE v.pwo IS NOT NULL) AS pwo_before, avg(v.pwo) FILTER (WHERE w.pwo IS NOT NULL) AS pwo_after
FROM ({correction_steps(as_of)} SELECT product_id, CAST(k AS DOUBLE) AS k FROM final WHERE k IS NOT NULL) k
JOIN ({_measures(as_of)}) b ON b.product_id = k.product_id
JOIN ({_measures(as_of + timedelta(days=7))}) a ON a.product_id = k.product_id
LEFT JOIN ({pwo} '{week}') w ON w.product_id = k.product_id
LEFT JOIN ({pwo} '{as_of}') v ON v.product_id = k.product_id
GROUP BY ALL"""


# The correction of every Monday from 2024-03-11 to 2024-04-22, with the weeks on both sides of it.
CORRECTION_EFFECT_SQL = "\nUNION ALL\n".join(_effect(date(2024, 3, 11) + timedelta(days=7 * i)) for i in range(7))
