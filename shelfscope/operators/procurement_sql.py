"""DuckDB statements of the procurement and stock batch queries, written from their
definitions, for tests over the same parquet tables. The weekly run is as of 2024-04-22."""

from datetime import date, datetime, timedelta

from shelfscope.config import BATCH_STATUSES, GTD_PATTERN
from shelfscope.operators.availability_sql import PSB_TAIL, stock_steps

_WEEK_ROWS_BODY = """
week AS (SELECT DISTINCT product_id, week_start, rpr, pwo, supply FROM weekly_metrics WHERE week_start = DATE '{week_start}'),
lines AS (SELECT product_id, unnest(supply) AS l FROM week),
supply AS (
    SELECT product_id,
           CASE WHEN sum(CASE WHEN l.nominal IS NULL OR l.package_count IS NULL THEN l.count_original
                              ELSE l.nominal * l.package_count END) <> 0
                THEN 100.0 * sum(l.fact) / sum(CASE WHEN l.nominal IS NULL OR l.package_count IS NULL THEN l.count_original
                                                    ELSE l.nominal * l.package_count END) END AS supply
    FROM lines GROUP BY product_id
),
shelf AS (
    SELECT product_id,
           CASE WHEN shelf_life_unit = 8 THEN 365.0 * shelf_life
                WHEN shelf_life_unit = 9 THEN (365.0 / 12.0) * shelf_life
                WHEN shelf_life_unit IN (10, 12) THEN shelf_life
                WHEN shelf_life_unit = 11 THEN shelf_life / 24.0
                ELSE 9999.0 END AS shelf_life_days
    FROM products
)
"""

WEEK_ROWS = _WEEK_ROWS_BODY.replace("{week_start}", "2024-04-15")

SUPPLY_FILL_RATE_SQL = "WITH " + WEEK_ROWS + """
SELECT product_id, CAST(supply AS DOUBLE) AS supply FROM supply
"""

SHELF_LIFE_DAYS_SQL = "WITH " + WEEK_ROWS + """
SELECT product_id, CAST(shelf_life_days AS DOUBLE) AS shelf_life_days FROM shelf
"""

# psb over the week ending 3 hours before the as-of midnight, then the correction steps.
def correction_steps(as_of: date) -> str:
    """psb over the week ending 3 hours before ``as_of`` midnight, then the correction steps."""
    end = datetime(as_of.year, as_of.month, as_of.day) - timedelta(hours=3)
    start = end - timedelta(days=7)
    return _correction_steps(start.isoformat(sep=" "), end.isoformat(sep=" "), (as_of - timedelta(days=7)).isoformat())


def _correction_steps(start: str, end: str, week_start: str) -> str:
    return stock_steps(start, end) + PSB_TAIL.replace(
        "\nSELECT pp.product_id, pp.name,", ",\npsb_report AS (\nSELECT pp.product_id, pp.name,", 1
    ).rstrip() + """
    ), """ + _WEEK_ROWS_BODY.replace("{week_start}", week_start) + """,
    inputs AS (
        SELECT w.product_id, coalesce(s.supply, 100.0) AS supply, w.rpr, r.psb, w.pwo, sh.shelf_life_days
        FROM week w
        LEFT JOIN supply s ON s.product_id = w.product_id
        LEFT JOIN psb_report r ON r.product_id = w.product_id
        LEFT JOIN shelf sh ON sh.product_id = w.product_id
    ),
    estimated AS (
        SELECT *, CASE WHEN supply = 0 OR psb = 0 THEN 100.0 ELSE 100.0 * psb / supply END AS estimate FROM inputs
    ),
    corrected AS (
        SELECT *,
               CASE WHEN pwo <= 10 OR (pwo <= 15 AND rpr >= 200) THEN 100.0 / estimate ELSE 1.0 END AS k_raw,
               CASE WHEN 0.8 * shelf_life_days < 3 THEN 2.0 WHEN 0.8 * shelf_life_days < 15 THEN 2.5
                    WHEN 0.8 * shelf_life_days < 30 THEN 3.0 ELSE 3.5 END AS cap
        FROM estimated
    ),
    final AS (SELECT *, CASE WHEN k_raw > cap THEN cap ELSE k_raw END AS k FROM corrected)
    """


_CORRECTION_STEPS = correction_steps(date(2024, 4, 22))

PROCUREMENT_INPUTS_SQL = _CORRECTION_STEPS + """
SELECT product_id, CAST(supply AS DOUBLE) AS supply, rpr, psb, pwo, CAST(shelf_life_days AS DOUBLE) AS shelf_life_days FROM inputs
"""

AVAILABILITY_ESTIMATE_SQL = _CORRECTION_STEPS + """
SELECT product_id, CAST(estimate AS DOUBLE) AS estimate FROM estimated
"""

RAW_CORRECTION_SQL = _CORRECTION_STEPS + """
SELECT product_id, CAST(k_raw AS DOUBLE) AS k_raw FROM corrected
"""

PROCUREMENT_CORRECTION_SQL = _CORRECTION_STEPS + """
SELECT product_id, CAST(k AS DOUBLE) AS k,
       CASE WHEN k IS NOT NULL THEN 'update hub_products set correction_coef = ' || CAST(CAST(k AS DECIMAL(38, 6)) AS VARCHAR)
            || ' where product_id = ' || CAST(product_id AS VARCHAR) || ';' END AS request
FROM final
"""

_STATUSES = ", ".join(f"'{s}'" for s in BATCH_STATUSES)

BATCH_STEPS = f"""
WITH raw AS (SELECT DISTINCT * FROM raw_batches),
texts AS (
    SELECT batch_id,
           nullif(regexp_replace(product, '^\\s+|\\s+$', '', 'g'), '') AS product,
           nullif(regexp_replace(organization, '^\\s+|\\s+$', '', 'g'), '') AS organization,
           nullif(regexp_replace(storage, '^\\s+|\\s+$', '', 'g'), '') AS storage,
           nullif(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '') AS amount,
           nullif(regexp_replace(estimate_price, '^\\s+|\\s+$', '', 'g'), '') AS estimate_price,
           nullif(regexp_replace(product_created_at, '^\\s+|\\s+$', '', 'g'), '') AS created,
           nullif(regexp_replace(product_expired_at, '^\\s+|\\s+$', '', 'g'), '') AS expired,
           nullif(regexp_replace(gtd_code, '^\\s+|\\s+$', '', 'g'), '') AS gtd_code,
           nullif(regexp_replace(status, '^\\s+|\\s+$', '', 'g'), '') AS status
    FROM raw
),
clean AS (
    SELECT t.*,
           CASE WHEN regexp_full_match(product, '[0-9]+') THEN TRY_CAST(product AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(organization, '[0-9]+') THEN TRY_CAST(organization AS BIGINT) END AS organization_id,
           CASE WHEN regexp_full_match(storage, '[0-9]+') THEN TRY_CAST(storage AS BIGINT) END AS storage_id,
           CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{{1,3}})?') THEN TRY_CAST(amount AS DECIMAL(14, 3)) END AS amount_value,
           CASE WHEN regexp_full_match(estimate_price, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(estimate_price AS DECIMAL(17, 2)) END AS price_value,
           coalesce(TRY_STRPTIME(created, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(created, '%Y-%m-%d %H:%M'), TRY_STRPTIME(created, '%Y-%m-%d')) AS created_at,
           coalesce(TRY_STRPTIME(expired, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(expired, '%Y-%m-%d %H:%M'), TRY_STRPTIME(expired, '%Y-%m-%d')) AS expired_at
    FROM texts t
),
form_errors AS (
    SELECT c.batch_id, list_filter([
        CASE WHEN c.product IS NULL THEN 'product_required' END,
        CASE WHEN c.product IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products) OR c.product IS NOT NULL AND c.product_id IS NULL THEN 'product_invalid' END,
        CASE WHEN c.organization IS NULL THEN 'organization_required' END,
        CASE WHEN c.organization IS NOT NULL AND coalesce(c.organization_id NOT IN (SELECT organization_id FROM organizations
              WHERE kind IN ('PROVIDER', 'CLIENT') AND status = 'ACTIVE'), true) THEN 'organization_invalid' END,
        CASE WHEN c.storage IS NULL THEN 'storage_required' END,
        CASE WHEN c.storage IS NOT NULL AND coalesce(c.storage_id NOT IN (SELECT organization_id FROM organizations WHERE kind = 'STORE'), true)
             THEN 'storage_invalid' END,
        CASE WHEN c.status IS NULL THEN 'status_required' END,
        CASE WHEN c.status IS NOT NULL AND c.status NOT IN ({_STATUSES}) THEN 'status_invalid' END,
        CASE WHEN c.gtd_code IS NOT NULL AND NOT regexp_matches(c.gtd_code, '{GTD_PATTERN}') THEN 'gtd_format' END,
        CASE WHEN c.amount IS NOT NULL AND c.amount_value IS NULL THEN 'amount_invalid' END,
        CASE WHEN c.estimate_price IS NOT NULL AND c.price_value IS NULL THEN 'price_invalid' END,
        CASE WHEN c.created IS NOT NULL AND c.created_at IS NULL THEN 'created_invalid' END,
        CASE WHEN c.expired IS NOT NULL AND c.expired_at IS NULL THEN 'expired_invalid' END
    ], lambda e: e IS NOT NULL) AS errors
    FROM clean c
),
customs AS (
    SELECT c.batch_id,
           CASE WHEN p.gtd_required IS TRUE AND NOT coalesce(regexp_matches(c.gtd_code, '{GTD_PATTERN}'), false) THEN 'gtd_required'
                WHEN p.gtd_required IS FALSE AND coalesce(regexp_matches(c.gtd_code, '{GTD_PATTERN}'), false) THEN 'gtd_forbidden' END AS error
    FROM clean c JOIN products p ON p.product_id = c.product_id
)
"""

CLEAN_BATCHES_SQL = BATCH_STEPS + """
SELECT batch_id, product_id, organization_id, storage_id, amount_value AS amount, price_value AS estimate_price,
       created_at, expired_at, gtd_code, status
FROM clean
"""

VALIDATE_BATCHES_SQL = BATCH_STEPS + """
SELECT batch_id, errors FROM form_errors
"""

CHECK_CUSTOMS_CODES_SQL = BATCH_STEPS + """
SELECT batch_id, error FROM customs
"""

STOCK_BATCH_INTAKE_SQL = BATCH_STEPS + """
SELECT f.batch_id, len(f.errors) = 0 AND g.error IS NULL AS valid,
       CASE WHEN g.error IS NULL THEN f.errors ELSE list_append(f.errors, g.error) END AS errors
FROM form_errors f LEFT JOIN customs g ON g.batch_id = f.batch_id
"""

BATCH_LOOKUP_LISTS_SQL = """
WITH rows AS (
    SELECT 'product' AS kind, product_id AS id, name AS title FROM products
    UNION ALL
    SELECT 'organization', organization_id, title FROM organizations WHERE kind IN ('PROVIDER', 'CLIENT') AND status = 'ACTIVE'
    UNION ALL
    SELECT 'storage', organization_id, title FROM organizations WHERE kind = 'STORE'
)
SELECT kind, id, title, CAST(row_number() OVER (PARTITION BY kind ORDER BY title, id) AS INTEGER) AS list_position
FROM rows
"""


def _reference(name: str, child: str, column: str, parent_rows: str) -> str:
    return f"""
    SELECT '{name}' AS reference, count(*) AS row_count,
           count(*) FILTER (WHERE c.{column} NOT IN (SELECT v FROM ({parent_rows}) WHERE v IS NOT NULL)) AS dangling
    FROM {child} c WHERE c.{column} IS NOT NULL"""


def _kind(kind: str) -> str:
    return f"SELECT organization_id AS v FROM organizations WHERE kind = '{kind}'"


DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    [
        _reference("store_items.product_id", "store_items", "product_id", "SELECT product_id AS v FROM products"),
        _reference("hub_products.product_id", "hub_products", "product_id", "SELECT product_id AS v FROM products"),
        _reference("weekly_metrics.product_id", "weekly_metrics", "product_id", "SELECT product_id AS v FROM products"),
        _reference("order_items.product_id", "order_items", "product_id", "SELECT product_id AS v FROM products"),
        _reference("store_items.store_id", "store_items", "store_id", _kind("STORE")),
        _reference("store_items.provider_id", "store_items", "provider_id", _kind("PROVIDER")),
        _reference("hub_products.provider_id", "hub_products", "provider_id", _kind("PROVIDER")),
        _reference("sales_orders.organization_id", "sales_orders", "organization_id", _kind("CLIENT")),
        _reference("stock_log.item_id", "stock_log", "item_id", "SELECT item_id AS v FROM store_items"),
        _reference("sale_periods.item_id", "sale_periods", "item_id", "SELECT item_id AS v FROM store_items"),
        _reference("sale_samples.item_id", "sale_samples", "item_id", "SELECT item_id AS v FROM store_items"),
        _reference("stock_log.hub_product_id", "stock_log", "hub_product_id", "SELECT hub_product_id AS v FROM hub_products"),
        _reference("order_items.order_id", "order_items", "order_id", "SELECT order_id AS v FROM sales_orders"),
        _reference("order_commands.order_id", "order_commands", "order_id", "SELECT order_id AS v FROM sales_orders"),
    ]
)

STOCK_LOG_QUALITY_SQL = """
WITH mapped AS (
    SELECT l.log_id, l.ts, l.level,
           CASE WHEN l.item_id IS NOT NULL AND sp.product_id IS NOT NULL THEN 'STORE'
                WHEN l.item_id IS NULL AND l.hub_product_id IS NOT NULL AND hp.product_id IS NOT NULL THEN 'HUB'
                ELSE 'UNMATCHED' END AS series,
           CASE WHEN l.item_id IS NOT NULL AND sp.product_id IS NOT NULL THEN sp.product_id
                WHEN l.item_id IS NULL AND l.hub_product_id IS NOT NULL AND hp.product_id IS NOT NULL THEN hp.product_id END AS product_id,
           CASE WHEN l.item_id IS NOT NULL AND sp.product_id IS NOT NULL THEN sp.store_id END AS store_id
    FROM stock_log l
    LEFT JOIN (SELECT si.item_id, si.product_id, si.store_id FROM store_items si
               WHERE si.product_id IN (SELECT product_id FROM products)) sp ON sp.item_id = l.item_id
    LEFT JOIN (SELECT h.hub_product_id, h.product_id FROM hub_products h
               WHERE h.product_id IN (SELECT product_id FROM products)) hp ON hp.hub_product_id = l.hub_product_id
),
raw_counts AS (SELECT series, product_id, store_id, count(*) AS row_count FROM mapped GROUP BY ALL),
distinct_rows AS (
    SELECT DISTINCT series, product_id, store_id, log_id, ts, level FROM mapped
),
ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY series, product_id, store_id ORDER BY log_id) AS prev_ts FROM distinct_rows
),
per AS (
    SELECT series, product_id, store_id, count(*) AS n, count(*) FILTER (WHERE ts < prev_ts) AS late,
           count(*) FILTER (WHERE level IS NULL) AS null_levels, count(*) FILTER (WHERE level < 0) AS negative_levels
    FROM ordered GROUP BY ALL
)
SELECT r.series, r.product_id, r.store_id, r.row_count, r.row_count - p.n AS repeated, p.late, p.null_levels, p.negative_levels
FROM raw_counts r JOIN per p ON p.series = r.series AND p.product_id IS NOT DISTINCT FROM r.product_id
                            AND p.store_id IS NOT DISTINCT FROM r.store_id
"""

SALE_PERIOD_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT item_id, start_ts, end_ts FROM sale_periods),
usable AS (SELECT * FROM d WHERE end_ts IS NULL OR end_ts > start_ts),
overlapping AS (
    SELECT u.item_id, count(*) AS overlapping
    FROM usable u
    WHERE EXISTS (
        SELECT 1 FROM usable v
        WHERE v.item_id = u.item_id AND (v.start_ts, v.end_ts) IS DISTINCT FROM (u.start_ts, u.end_ts)
          AND u.start_ts < coalesce(v.end_ts, TIMESTAMP '9999-12-31') AND v.start_ts < coalesce(u.end_ts, TIMESTAMP '9999-12-31'))
    GROUP BY u.item_id
)
SELECT r.item_id, count(*) AS periods,
       any_value(raw.n) - count(*) AS repeated,
       count(*) FILTER (WHERE r.end_ts IS NULL) AS open_periods,
       count(*) FILTER (WHERE r.end_ts < r.start_ts) AS reversed,
       count(*) FILTER (WHERE r.end_ts = r.start_ts) AS empty,
       coalesce(any_value(o.overlapping), 0) AS overlapping
FROM d r
JOIN (SELECT item_id, count(*) AS n FROM sale_periods GROUP BY item_id) raw ON raw.item_id = r.item_id
LEFT JOIN overlapping o ON o.item_id = r.item_id
GROUP BY r.item_id
"""

# Streams and the history merge, stated as the batch results their final tables equal.
BATCH_INTAKE_STREAM_SQL = STOCK_BATCH_INTAKE_SQL

STOCK_LOG_MERGE_SQL = """
SELECT DISTINCT log_id, item_id, hub_product_id, ts, level, type_id FROM stock_log
"""

SALE_SHARE_STREAM_SQL = """
WITH samples AS (SELECT DISTINCT item_id, ts, ab, instant FROM sale_samples),
counts AS (
    SELECT CAST(s.ts AS DATE) AS day, si.product_id, si.store_id,
           CAST(count(*) FILTER (WHERE s.ab IS TRUE) AS HUGEINT) AS a,
           CAST(count(*) FILTER (WHERE s.instant IS TRUE) AS HUGEINT) AS i
    FROM samples s JOIN store_items si ON si.item_id = s.item_id
    WHERE si.product_id IN (SELECT product_id FROM products)
    GROUP BY ALL
)
SELECT day, product_id, store_id,
       CAST((2 * a * 9000000000000 + 86400000000) // (2 * 86400000000) AS DOUBLE) / 100.0 AS ab_pct,
       CAST((2 * i * 9000000000000 + 86400000000) // (2 * 86400000000) AS DOUBLE) / 100.0 AS instant_pct
FROM counts
"""

STOCK_LEVEL_STREAM_SQL = """
WITH known AS (SELECT product_id FROM products),
rows AS (
    SELECT 'STORE' AS series, si.product_id, si.store_id, l.log_id, l.ts, l.level
    FROM stock_log l JOIN store_items si ON si.item_id = l.item_id
    WHERE si.product_id IN (SELECT product_id FROM known)
    UNION ALL
    SELECT 'HUB', h.product_id, NULL, l.log_id, l.ts, l.level
    FROM stock_log l JOIN hub_products h ON h.hub_product_id = l.hub_product_id
    WHERE l.item_id IS NULL AND h.product_id IN (SELECT product_id FROM known)
),
latest AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY series, product_id, store_id ORDER BY log_id DESC) = 1
),
store_thr AS (
    SELECT product_id, store_id,
           max(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                    WHEN dimension_type = 1 AND unit_id = 2 AND weight IS NOT NULL THEN weight / 1000.0
                    WHEN dimension_type = 1 AND unit_id = 1 AND weight IS NOT NULL THEN weight ELSE 1.0 END) AS thr
    FROM store_items
    WHERE store_id IN (SELECT organization_id FROM organizations WHERE kind = 'STORE' AND status = 'ACTIVE')
      AND product_id IN (SELECT product_id FROM known)
    GROUP BY ALL
),
hub_thr AS (
    SELECT product_id,
           max(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                    WHEN dimension_type = 1 AND unit_id = 2 AND weight IS NOT NULL THEN weight / 1000.0
                    WHEN dimension_type = 1 AND unit_id = 1 AND weight IS NOT NULL THEN weight ELSE 1.0 END) AS thr
    FROM hub_products WHERE is_actual IS TRUE AND product_id IN (SELECT product_id FROM known)
    GROUP BY ALL
)
SELECT l.series, l.product_id, l.store_id, l.log_id, l.ts, l.level,
       l.level < coalesce(CASE WHEN l.series = 'STORE' THEN st.thr ELSE ht.thr END, 1.0) AS out_of_stock
FROM latest l
LEFT JOIN store_thr st ON l.series = 'STORE' AND st.product_id = l.product_id AND st.store_id = l.store_id
LEFT JOIN hub_thr ht ON l.series = 'HUB' AND ht.product_id = l.product_id
"""

# The weekly correction for every Monday as-of from 2024-03-11 to 2024-04-29, unioned.
WEEKLY_CORRECTION_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{a - timedelta(days=7)}' AS week_start, product_id, CAST(k AS DOUBLE) AS k "
    f"FROM ({correction_steps(a)} SELECT product_id, k FROM final)"
    for a in [date(2024, 3, 11) + timedelta(days=7 * i) for i in range(8)]
)

CORRECTION_STATEMENTS_SQL = _CORRECTION_STEPS + """
SELECT product_id, 'update hub_products set correction_coef = ' || CAST(CAST(k AS DECIMAL(38, 6)) AS VARCHAR)
       || ' where product_id = ' || CAST(product_id AS VARCHAR) || ';' AS request
FROM final WHERE k IS NOT NULL
"""

APPLY_CORRECTIONS_SQL = _CORRECTION_STEPS + """
SELECT h.hub_product_id, h.product_id, h.provider_id, h.is_active, h.is_actual, h.dimension_type, h.unit_id, h.weight,
       coalesce(CAST(f.k AS DOUBLE), h.correction_coef) AS correction_coef
FROM hub_products h LEFT JOIN (SELECT product_id, k FROM final WHERE k IS NOT NULL) f ON f.product_id = h.product_id
"""

IN_STOCK_STEPS = BATCH_STEPS + """,
in_stock AS (
    SELECT c.batch_id, c.product_id, c.storage_id, c.amount_value AS amount, c.expired_at
    FROM clean c JOIN form_errors f ON f.batch_id = c.batch_id LEFT JOIN customs g ON g.batch_id = c.batch_id
    WHERE len(f.errors) = 0 AND g.error IS NULL AND c.status = 'IN_STOCK'
)"""

# Running totals of lines and batches, joined where their stretches overlap.
ALLOCATE_BATCHES_SQL = IN_STOCK_STEPS + """,
supply AS (
    SELECT product_id, batch_id, sum(amount) OVER w - amount AS s, sum(amount) OVER w AS e
    FROM in_stock WHERE amount > 0 AND (expired_at IS NULL OR expired_at > TIMESTAMP '2024-04-29')
    WINDOW w AS (PARTITION BY product_id ORDER BY expired_at NULLS LAST, batch_id)
),
demand AS (
    SELECT i.product_id, i.order_id, i.item_id, sum(i.amount) OVER w - i.amount AS s, sum(i.amount) OVER w AS e
    FROM order_items i JOIN sales_orders o ON o.order_id = i.order_id
    WHERE i.amount > 0 AND o.status IN ('CONFIRMED', 'IN_PROGRESS', 'PAID')
    WINDOW w AS (PARTITION BY i.product_id ORDER BY o.created_at, o.order_id, i.item_id)
),
total AS (SELECT product_id, max(e) AS e FROM supply GROUP BY product_id)
SELECT d.item_id, b.batch_id, d.order_id, d.product_id, least(d.e, b.e) - greatest(d.s, b.s) AS amount
FROM demand d JOIN supply b ON b.product_id = d.product_id AND b.s < d.e AND d.s < b.e
UNION ALL
SELECT d.item_id, NULL, d.order_id, d.product_id, d.e - greatest(d.s, coalesce(t.e, 0))
FROM demand d LEFT JOIN total t ON t.product_id = d.product_id WHERE d.e > coalesce(t.e, 0)
"""

STOCK_RECONCILIATION_SQL = IN_STOCK_STEPS + """,
booked AS (SELECT product_id, storage_id AS store_id, sum(coalesce(amount, 0)) AS booked FROM in_stock GROUP BY ALL),
logged AS (
    SELECT si.product_id, si.store_id, l.level AS logged
    FROM stock_log l JOIN store_items si ON si.item_id = l.item_id
    WHERE l.ts < TIMESTAMP '2024-04-29' AND si.product_id IN (SELECT product_id FROM products)
    QUALIFY row_number() OVER (PARTITION BY si.product_id, si.store_id ORDER BY l.log_id DESC) = 1
)
SELECT coalesce(b.product_id, l.product_id) AS product_id, coalesce(b.store_id, l.store_id) AS store_id,
       CASE WHEN l.product_id IS NULL THEN 'BOOKED' WHEN b.product_id IS NULL THEN 'LOGGED' ELSE 'BOTH' END AS side,
       b.booked, l.logged, coalesce(l.logged, 0) - coalesce(CAST(b.booked AS DOUBLE), 0) AS difference
FROM booked b FULL JOIN logged l ON l.product_id = b.product_id AND l.store_id = b.store_id
"""
