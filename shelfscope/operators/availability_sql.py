"""DuckDB statements of the availability queries, written directly from their definitions.

They pair every store outage with every hub outage and sum the overlaps, where the Spark
plans use prefix sums; tests run both over the same parquet tables and compare. Each
statement covers the default period [2024-04-15, 2024-04-22) and reads the tables as
views named after them.
"""



def stock_steps(start: str, end: str) -> str:
    """Shared steps for stock availability over [start, end): assortment, thresholds,
    level intervals, outages, last readings, gap fills, clipped intervals and pairwise
    joint outage time."""
    return _STOCK_STEPS_BODY.replace("{start}", start).replace("{end}", end)


_STOCK_STEPS_BODY = """
WITH params AS (
    SELECT TIMESTAMP '{start}' AS p_from, TIMESTAMP '{end}' AS p_to
),
active_stores AS (
    SELECT organization_id AS store_id FROM organizations WHERE kind = 'STORE' AND status = 'ACTIVE'
),
n_stores AS (SELECT count(*) AS n FROM active_stores),
assortment AS (
    SELECT DISTINCT p.product_id, p.name, si.store_id
    FROM store_items si JOIN products p ON p.product_id = si.product_id
    WHERE si.is_active IS TRUE AND si.in_sellout IS NOT TRUE
      AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
      AND si.store_id IN (SELECT store_id FROM active_stores)
      AND si.product_id IN (SELECT product_id FROM hub_products WHERE is_active IS TRUE)
),
store_thr AS (
    SELECT product_id, store_id,
           max(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                    WHEN dimension_type = 1 AND unit_id = 2 AND weight IS NOT NULL THEN weight / 1000.0
                    WHEN dimension_type = 1 AND unit_id = 1 AND weight IS NOT NULL THEN weight
                    ELSE 1.0 END) AS thr
    FROM store_items
    WHERE store_id IN (SELECT store_id FROM active_stores)
      AND product_id IN (SELECT product_id FROM products)
    GROUP BY product_id, store_id
),
hub_thr AS (
    SELECT product_id,
           max(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                    WHEN dimension_type = 1 AND unit_id = 2 AND weight IS NOT NULL THEN weight / 1000.0
                    WHEN dimension_type = 1 AND unit_id = 1 AND weight IS NOT NULL THEN weight
                    ELSE 1.0 END) AS thr
    FROM hub_products
    WHERE is_actual IS TRUE AND product_id IN (SELECT product_id FROM products)
    GROUP BY product_id
),
log AS (SELECT DISTINCT log_id, item_id, hub_product_id, ts, level FROM stock_log),
series AS (
    SELECT 'STORE' AS series, si.product_id, si.store_id, l.log_id, l.ts, l.level
    FROM log l JOIN store_items si ON si.item_id = l.item_id
    WHERE si.product_id IN (SELECT product_id FROM products)
    UNION ALL
    SELECT 'HUB', h.product_id, NULL, l.log_id, l.ts, l.level
    FROM log l JOIN hub_products h ON h.hub_product_id = l.hub_product_id
    WHERE l.item_id IS NULL AND h.product_id IN (SELECT product_id FROM products)
),
intervals AS (
    SELECT s.*, lead(ts) OVER (PARTITION BY series, product_id, store_id ORDER BY log_id) AS next_ts
    FROM series s
),
bounded AS (
    SELECT i.log_id, i.series, i.product_id, i.store_id, i.level, i.ts AS start_ts, coalesce(i.next_ts, p.p_to) AS end_ts
    FROM intervals i, params p
    WHERE i.ts < p.p_to
),
store_out AS (
    SELECT b.log_id, b.product_id, b.store_id, b.start_ts, least(b.end_ts, p.p_to) AS end_ts
    FROM bounded b LEFT JOIN store_thr t ON t.product_id = b.product_id AND t.store_id = b.store_id, params p
    WHERE b.series = 'STORE' AND b.level < coalesce(t.thr, 1.0)
      AND b.end_ts >= p.p_from AND b.start_ts < p.p_to AND least(b.end_ts, p.p_to) >= b.start_ts
),
hub_out AS (
    SELECT DISTINCT b.product_id, b.start_ts, least(b.end_ts, p.p_to) AS end_ts
    FROM bounded b LEFT JOIN hub_thr t ON t.product_id = b.product_id, params p
    WHERE b.series = 'HUB' AND b.level < coalesce(t.thr, 1.0)
      AND b.end_ts >= p.p_from AND b.start_ts < p.p_to AND least(b.end_ts, p.p_to) >= b.start_ts
),
ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY series, product_id, store_id ORDER BY log_id DESC) AS rn
    FROM series s, params p
    WHERE s.ts < p.p_to
),
store_last AS (SELECT product_id, store_id, ts, level FROM ranked WHERE series = 'STORE' AND rn = 1),
hub_last AS (SELECT product_id, ts, level FROM ranked WHERE series = 'HUB' AND rn = 1),
fills AS (
    SELECT a.product_id, a.store_id,
           a.product_id NOT IN (SELECT product_id FROM store_out so WHERE so.store_id = a.store_id)
             AND coalesce(sl.ts, p.p_from) <= p.p_from
             AND coalesce(sl.level, 0) < coalesce(st.thr, 1.0) AS store_fill,
           a.product_id NOT IN (SELECT product_id FROM hub_out)
             AND coalesce(CASE WHEN sl.ts IS NOT NULL THEN hl.ts END, p.p_from) <= p.p_from
             AND coalesce(CASE WHEN sl.ts IS NOT NULL THEN hl.level END, 0) < coalesce(ht.thr, 1.0) AS hub_fill
    FROM assortment a
    LEFT JOIN store_last sl ON sl.product_id = a.product_id AND sl.store_id = a.store_id
    LEFT JOIN hub_last hl ON hl.product_id = a.product_id
    LEFT JOIN store_thr st ON st.product_id = a.product_id AND st.store_id = a.store_id
    LEFT JOIN hub_thr ht ON ht.product_id = a.product_id,
    params p
),
clipped AS (
    SELECT so.product_id, so.store_id, 'STORE' AS side,
           greatest(so.start_ts, p.p_from) AS s, least(so.end_ts, p.p_to) AS e
    FROM store_out so, params p
    WHERE EXISTS (SELECT 1 FROM assortment a WHERE a.product_id = so.product_id AND a.store_id = so.store_id)
    UNION ALL
    SELECT a.product_id, a.store_id, 'HUB', greatest(h.start_ts, p.p_from), least(h.end_ts, p.p_to)
    FROM hub_out h JOIN assortment a ON a.product_id = h.product_id, params p
    UNION ALL
    SELECT f.product_id, f.store_id, 'STORE', p.p_from, p.p_to FROM fills f, params p WHERE f.store_fill
    UNION ALL
    SELECT f.product_id, f.store_id, 'HUB', p.p_from, p.p_to FROM fills f, params p WHERE f.hub_fill
),
joint AS (
    SELECT s.product_id, s.store_id,
           sum(greatest(0, epoch_us(least(s.e, h.e)) - epoch_us(greatest(s.s, h.s)))) AS joint_us
    FROM clipped s JOIN clipped h
      ON h.product_id = s.product_id AND h.store_id = s.store_id AND s.side = 'STORE' AND h.side = 'HUB'
    GROUP BY s.product_id, s.store_id
)
"""

STOCK_STEPS = stock_steps("2024-04-15 00:00:00", "2024-04-22 00:00:00")

# Per product joint outage time and psb; appended to the shared steps.
PSB_TAIL = """,
per_product AS (
    SELECT a.product_id, a.name, coalesce(sum(j.joint_us), 0) AS joint_us
    FROM (SELECT DISTINCT product_id, name, store_id FROM assortment) a
    LEFT JOIN joint j ON j.product_id = a.product_id AND j.store_id = a.store_id
    GROUP BY a.product_id, a.name
)
SELECT pp.product_id, pp.name,
       100.0 * (1 - CAST(pp.joint_us AS DOUBLE)
                    / (CAST(n.n AS DOUBLE) * CAST(epoch_us(p.p_to) - epoch_us(p.p_from) AS DOUBLE))) AS psb
FROM per_product pp, n_stores n, params p
"""

STOCK_AVAILABILITY_SQL = STOCK_STEPS + PSB_TAIL

STOCK_LEVEL_INTERVALS_SQL = STOCK_STEPS + """
SELECT log_id, series, product_id, store_id, start_ts, end_ts, level FROM bounded
"""

STORE_STOCKOUTS_SQL = STOCK_STEPS + """
SELECT log_id, product_id, store_id, start_ts, end_ts FROM store_out
"""

HUB_STOCKOUTS_SQL = STOCK_STEPS + """
SELECT product_id, start_ts, end_ts FROM hub_out
"""

STOCK_AS_OF_SQL = STOCK_STEPS + """
SELECT sl.product_id, sl.store_id, sl.level AS store_level, sl.ts AS store_ts, hl.level AS hub_level, hl.ts AS hub_ts
FROM store_last sl LEFT JOIN hub_last hl ON hl.product_id = sl.product_id
"""

FILL_MISSING_STOCKOUTS_SQL = STOCK_STEPS + """
SELECT f.product_id, f.store_id, 'STORE' AS side, p.p_from AS start_ts, p.p_to AS end_ts FROM fills f, params p WHERE f.store_fill
UNION ALL
SELECT f.product_id, f.store_id, 'HUB', p.p_from, p.p_to FROM fills f, params p WHERE f.hub_fill
"""

CLIP_OUTAGE_INTERVALS_SQL = STOCK_STEPS + """
SELECT product_id, store_id, side, s AS start_ts, e AS end_ts FROM clipped
"""

_PAIR_JOINT = STOCK_STEPS + """,
pairs AS (SELECT DISTINCT product_id, name, store_id FROM assortment),
pair_joint AS (
    SELECT a.product_id, a.name, a.store_id, coalesce(j.joint_us, 0) AS joint_us
    FROM pairs a LEFT JOIN joint j ON j.product_id = a.product_id AND j.store_id = a.store_id
)
"""

JOINT_STOCKOUT_TIME_SQL = _PAIR_JOINT + """
SELECT product_id, store_id, CAST(joint_us AS DOUBLE) / 1e6 AS joint_seconds FROM pair_joint
"""

STORE_AVAILABILITY_SQL = _PAIR_JOINT + """
SELECT pj.product_id, pj.store_id,
       100.0 * (1 - CAST(pj.joint_us AS DOUBLE) / CAST(epoch_us(p.p_to) - epoch_us(p.p_from) AS DOUBLE)) AS psb_store
FROM pair_joint pj, params p
"""

HUB_STORE_OUTAGE_SPLIT_SQL = _PAIR_JOINT + """
SELECT pj.product_id, pj.store_id,
       coalesce((SELECT sum(greatest(0, epoch_us(c.e) - epoch_us(c.s))) FROM clipped c
                 WHERE c.product_id = pj.product_id AND c.store_id = pj.store_id AND c.side = 'STORE'), 0) / 1e6 AS store_seconds,
       coalesce((SELECT sum(greatest(0, epoch_us(c.e) - epoch_us(c.s))) FROM clipped c
                 WHERE c.product_id = pj.product_id AND c.store_id = pj.store_id AND c.side = 'HUB'), 0) / 1e6 AS hub_seconds,
       CAST(pj.joint_us AS DOUBLE) / 1e6 AS joint_seconds
FROM pair_joint pj
"""

TOP_JOINT_OUTAGE_PRODUCTS_SQL = _PAIR_JOINT + """
SELECT CAST(row_number() OVER (ORDER BY joint_hours DESC, product_id) AS INTEGER) AS rank_no, product_id, name, joint_hours
FROM (SELECT product_id, name, CAST(sum(joint_us) AS DOUBLE) / 3.6e9 AS joint_hours FROM pair_joint GROUP BY product_id, name)
QUALIFY rank_no <= 50
"""

# Shared steps for on-sale availability: eligible sale periods adjusted to the period and
# snapshot counts per store.
SALE_STEPS = """
WITH params AS (
    SELECT TIMESTAMP '2024-04-15 00:00:00' AS p_from, TIMESTAMP '2024-04-22 00:00:00' AS p_to
),
span AS (
    SELECT CAST(epoch_us(p_to) - epoch_us(p_from) AS HUGEINT) AS t_us,
           date_trunc('hour', p_from) AS h_from, date_trunc('hour', p_to) AS h_to
    FROM params
),
active_stores AS (
    SELECT organization_id AS store_id FROM organizations WHERE kind = 'STORE' AND status = 'ACTIVE'
),
n_stores AS (SELECT CAST(count(*) AS HUGEINT) AS n FROM active_stores),
assortment AS (
    SELECT DISTINCT p.product_id, p.name, si.store_id
    FROM store_items si JOIN products p ON p.product_id = si.product_id
    WHERE si.is_active IS TRUE AND si.in_sellout IS NOT TRUE
      AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
      AND si.store_id IN (SELECT store_id FROM active_stores)
      AND si.product_id IN (SELECT product_id FROM hub_products WHERE is_active IS TRUE)
),
eligible AS (
    SELECT si.item_id, si.product_id, si.store_id
    FROM store_items si JOIN products p ON p.product_id = si.product_id
    WHERE si.is_active IS TRUE AND si.in_sellout IS NOT TRUE
      AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
      AND si.store_id IN (SELECT store_id FROM active_stores)
      AND si.provider_id IN (SELECT organization_id FROM organizations WHERE status = 'ACTIVE')
),
adjusted AS (
    SELECT e.item_id, e.product_id, e.store_id, sp.start_ts AS orig_start_ts, sp.end_ts AS orig_end_ts,
           CASE WHEN sp.start_ts < p.p_from
                     AND (sp.end_ts IS NULL OR sp.end_ts > p.p_to OR (sp.end_ts > p.p_from AND sp.end_ts < p.p_to))
                THEN s.h_from ELSE sp.start_ts END AS new_start,
           CASE WHEN sp.start_ts < p.p_to AND (sp.end_ts IS NULL OR sp.end_ts > p.p_to)
                THEN s.h_to ELSE sp.end_ts END AS new_end
    FROM (SELECT DISTINCT item_id, start_ts, end_ts FROM sale_periods) sp
    JOIN eligible e ON e.item_id = sp.item_id, params p, span s
),
kept AS (
    SELECT a.item_id, a.product_id, a.store_id, a.orig_start_ts, a.orig_end_ts, a.new_start, a.new_end,
           CAST(epoch_us(a.new_end) - epoch_us(a.new_start) AS HUGEINT) AS us
    FROM adjusted a, params p
    WHERE a.new_start >= p.p_from AND a.new_end <= p.p_to
),
per_product AS (
    SELECT a.product_id, a.name, coalesce(sum(k.us), 0) AS us
    FROM assortment a LEFT JOIN kept k ON k.product_id = a.product_id AND k.store_id = a.store_id
    GROUP BY a.product_id, a.name
),
snap AS (
    SELECT si.product_id, si.store_id, CAST(count(*) FILTER (WHERE s.ab IS TRUE) AS HUGEINT) AS n_ab,
           CAST(count(*) FILTER (WHERE s.instant IS TRUE) AS HUGEINT) AS n_instant
    FROM (SELECT DISTINCT item_id, ts, ab, instant FROM sale_samples, params
          WHERE ts >= params.p_from AND ts < params.p_to) s
    JOIN store_items si ON si.item_id = s.item_id
    WHERE si.product_id IN (SELECT product_id FROM products)
    GROUP BY si.product_id, si.store_id
),
network AS (
    SELECT sn.product_id, sum((2 * sn.n_ab * 9000000000000 + sp.t_us) // (2 * sp.t_us)) AS ab_cents
    FROM snap sn, span sp
    GROUP BY sn.product_id
)
"""

SALE_TAIL = """
rounded AS (
    SELECT pp.product_id, pp.name, n.n, nw.ab_cents,
           CASE WHEN pp.us >= 0
                THEN (2 * pp.us * 10000 + sp.t_us * n.n) // (2 * sp.t_us * n.n)
                ELSE -((2 * (-pp.us) * 10000 + sp.t_us * n.n) // (2 * sp.t_us * n.n)) END AS pv_ab_cents
    FROM per_product pp LEFT JOIN network nw ON nw.product_id = pp.product_id, span sp, n_stores n
)
SELECT product_id, name,
       CAST(pv_ab_cents AS DOUBLE) / 100.0 AS pv_ab,
       CASE WHEN ab_cents IS NULL THEN NULL
            WHEN pv_ab_cents * n - ab_cents < 0 THEN 0.0
            ELSE CAST((2 * (pv_ab_cents * n - ab_cents) + n) // (2 * n) AS DOUBLE) / 100.0 END AS pv
FROM rounded
"""

SALE_AVAILABILITY_SQL = SALE_STEPS + ",\n" + SALE_TAIL

SALE_INTERVALS_SQL = SALE_STEPS + """
SELECT DISTINCT item_id, product_id, store_id, orig_start_ts, orig_end_ts, new_start AS start_ts, new_end AS end_ts,
       CAST(us AS DOUBLE) / 1e6 AS seconds
FROM kept
"""

STORE_SALE_SHARE_SQL = SALE_STEPS + """
SELECT a.product_id, a.store_id, 100.0 * CAST(coalesce(sum(k.us), 0) AS DOUBLE) / CAST(sp.t_us AS DOUBLE) AS pct
FROM (SELECT DISTINCT product_id, store_id FROM assortment) a
LEFT JOIN kept k ON k.product_id = a.product_id AND k.store_id = a.store_id, span sp
GROUP BY a.product_id, a.store_id, sp.t_us
"""

SNAPSHOT_SHARE_SQL = SALE_STEPS + """,
cents AS (
    SELECT sn.product_id, sn.store_id,
           (2 * sn.n_ab * 9000000000000 + sp.t_us) // (2 * sp.t_us) AS ab_cents,
           (2 * sn.n_instant * 9000000000000 + sp.t_us) // (2 * sp.t_us) AS instant_cents
    FROM snap sn, span sp
)
SELECT product_id, store_id, CAST(ab_cents AS DOUBLE) / 100.0 AS ab_pct, CAST(instant_cents AS DOUBLE) / 100.0 AS instant_pct,
       CAST(ab_cents + instant_cents AS DOUBLE) / 100.0 AS total_pct
FROM cents
"""

NETWORK_SNAPSHOT_SHARE_SQL = SALE_STEPS + """
SELECT nw.product_id, CAST(nw.ab_cents AS DOUBLE) / (100.0 * CAST(n.n AS DOUBLE)) AS ab_share FROM network nw, n_stores n
"""

ACTIVE_ASSORTMENT_SQL = STOCK_STEPS + """
SELECT product_id, name, store_id FROM assortment
"""

STORE_UNIT_THRESHOLD_SQL = STOCK_STEPS + """
SELECT product_id, store_id, CAST(thr AS DOUBLE) AS threshold FROM store_thr
"""

HUB_UNIT_THRESHOLD_SQL = STOCK_STEPS + """
SELECT product_id, CAST(thr AS DOUBLE) AS threshold FROM hub_thr
"""

ASSORTMENT_COVERAGE_SQL = STOCK_STEPS + """
SELECT s.store_id,
       (SELECT count(DISTINCT product_id) FROM store_items si WHERE si.store_id = s.store_id) AS listed_products,
       (SELECT count(*) FROM store_items si WHERE si.store_id = s.store_id AND si.is_active IS TRUE) AS active_listings,
       (SELECT count(*) FROM assortment a WHERE a.store_id = s.store_id) AS assortment_products
FROM active_stores s
"""

# The corrected report looks the hub up by product even for pairs without store history.
STOCK_AVAILABILITY_CORRECTED_SQL = (
    STOCK_STEPS.replace("coalesce(CASE WHEN sl.ts IS NOT NULL THEN hl.ts END, p.p_from)", "coalesce(hl.ts, p.p_from)")
    .replace("coalesce(CASE WHEN sl.ts IS NOT NULL THEN hl.level END, 0)", "coalesce(hl.level, 0)")
    + PSB_TAIL
)

STOCKOUT_EPISODES_SQL = stock_steps("2024-04-15 00:00:00", "2024-04-29 00:00:00") + """,
outs AS (
    SELECT b.product_id, b.store_id, b.log_id, b.start_ts, b.end_ts
    FROM bounded b LEFT JOIN store_thr t ON t.product_id = b.product_id AND t.store_id = b.store_id
    WHERE b.series = 'STORE' AND b.end_ts >= b.start_ts AND b.level < coalesce(t.thr, 1.0)
),
flagged AS (
    SELECT *, CASE WHEN max(end_ts) OVER (PARTITION BY product_id, store_id ORDER BY start_ts, end_ts, log_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_ts THEN 0 ELSE 1 END AS opens
    FROM outs
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY product_id, store_id ORDER BY start_ts, end_ts, log_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM flagged
)
SELECT product_id, store_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       CAST(epoch_us(max(end_ts)) - epoch_us(min(start_ts)) AS DOUBLE) / 3.6e9 AS hours, count(*) AS readings
FROM numbered GROUP BY product_id, store_id, episode
"""

# The corrected on-sale report clips sale periods to the period and counts no snapshots as 0.
SALE_AVAILABILITY_CORRECTED_SQL = (
    SALE_STEPS.replace(
        "CASE WHEN sp.start_ts < p.p_from\n                     AND (sp.end_ts IS NULL OR sp.end_ts > p.p_to OR (sp.end_ts > p.p_from AND sp.end_ts < p.p_to))\n                THEN s.h_from ELSE sp.start_ts END AS new_start",
        "greatest(sp.start_ts, p.p_from) AS new_start",
    )
    .replace(
        "CASE WHEN sp.start_ts < p.p_to AND (sp.end_ts IS NULL OR sp.end_ts > p.p_to)\n                THEN s.h_to ELSE sp.end_ts END AS new_end",
        "least(coalesce(sp.end_ts, p.p_to), p.p_to) AS new_end",
    )
    .replace("WHERE a.new_start >= p.p_from AND a.new_end <= p.p_to", "WHERE a.new_end > a.new_start")
    + ",\n"
    + SALE_TAIL.replace("nw.ab_cents", "coalesce(nw.ab_cents, 0) AS ab_cents", 1)
)


def sale_steps(start: str, end: str) -> str:
    """The on-sale shared steps over [start, end)."""
    return SALE_STEPS.replace("TIMESTAMP '2024-04-15 00:00:00' AS p_from", f"TIMESTAMP '{start}' AS p_from").replace(
        "TIMESTAMP '2024-04-22 00:00:00' AS p_to", f"TIMESTAMP '{end}' AS p_to"
    )


def _dates(first: str, count: int, step_days: int) -> list:
    from datetime import date, timedelta

    d0 = date.fromisoformat(first)
    return [d0 + timedelta(days=step_days * i) for i in range(count)]


# One psb statement per day of the data span, unioned.
DAILY_STOCK_AVAILABILITY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS day, product_id, psb FROM ({stock_steps(f'{d} 00:00:00', f'{d.fromordinal(d.toordinal() + 1)} 00:00:00') + PSB_TAIL})"
    for d in _dates("2024-03-04", 56, 1)
)

# psb and the on-sale report per week, joined per product, unioned over the eight weeks.
WEEKLY_AVAILABILITY_TREND_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{w}' AS week_start, s.product_id, s.psb, v.pv_ab, v.pv "
    f"FROM ({stock_steps(f'{w} 00:00:00', f'{w.fromordinal(w.toordinal() + 7)} 00:00:00') + PSB_TAIL}) s "
    f"LEFT JOIN ({sale_steps(f'{w} 00:00:00', f'{w.fromordinal(w.toordinal() + 7)} 00:00:00') + ',' + chr(10) + SALE_TAIL}) v "
    f"ON v.product_id = s.product_id"
    for w in _dates("2024-03-04", 8, 7)
)

# Every stretch between two neighbouring interval ends of a pair is tested against each kind of interval.
SALE_STOCK_MISMATCH_SQL = STOCK_STEPS + """,
eligible AS (
    SELECT si.item_id, si.product_id, si.store_id
    FROM store_items si JOIN products p ON p.product_id = si.product_id
    WHERE si.is_active IS TRUE AND si.in_sellout IS NOT TRUE
      AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
      AND si.store_id IN (SELECT store_id FROM active_stores)
      AND si.provider_id IN (SELECT organization_id FROM organizations WHERE status = 'ACTIVE')
),
spans AS (
    SELECT product_id, store_id, side, s, e FROM clipped
    UNION ALL
    SELECT e.product_id, e.store_id, 'SALE', greatest(sp.start_ts, p.p_from), least(coalesce(sp.end_ts, p.p_to), p.p_to)
    FROM sale_periods sp JOIN eligible e ON e.item_id = sp.item_id, params p
),
solid AS (SELECT * FROM spans WHERE s < e),
points AS (
    SELECT product_id, store_id, s AS edge FROM solid UNION SELECT product_id, store_id, e FROM solid
    UNION SELECT a.product_id, a.store_id, p.p_from FROM assortment a, params p
    UNION SELECT a.product_id, a.store_id, p.p_to FROM assortment a, params p
),
stretches AS (
    SELECT product_id, store_id, edge AS s, lead(edge) OVER (PARTITION BY product_id, store_id ORDER BY edge) AS e FROM points
),
judged AS (
    SELECT t.product_id, t.store_id, t.s, (epoch_us(t.e) - epoch_us(t.s)) / 1e6 AS seconds,
           coalesce(bool_or(x.side = 'SALE'), false) AS offered,
           coalesce(bool_or(x.side = 'STORE'), false) AND coalesce(bool_or(x.side = 'HUB'), false) AS is_out
    FROM stretches t
    LEFT JOIN solid x ON x.product_id = t.product_id AND x.store_id = t.store_id AND x.s <= t.s AND x.e >= t.e
    WHERE t.e IS NOT NULL
    GROUP BY ALL
)
SELECT j.product_id, j.store_id,
       coalesce(sum(seconds) FILTER (WHERE offered AND is_out), 0) AS offered_out,
       coalesce(sum(seconds) FILTER (WHERE offered AND NOT is_out), 0) AS offered_in,
       coalesce(sum(seconds) FILTER (WHERE NOT offered AND NOT is_out), 0) AS hidden_in,
       coalesce(sum(seconds) FILTER (WHERE NOT offered AND is_out), 0) AS hidden_out
FROM judged j JOIN (SELECT DISTINCT product_id, store_id FROM assortment) a USING (product_id, store_id)
GROUP BY ALL
"""

STOCK_COVER_DAYS_SQL = STOCK_STEPS + """,
known AS (
    SELECT s.*, lag(level) OVER (PARTITION BY series, product_id, store_id ORDER BY log_id) AS previous
    FROM series s WHERE ts < TIMESTAMP '2024-04-29' AND level IS NOT NULL
),
uses AS (
    SELECT series, product_id, store_id, sum(previous - level) AS used FROM known
    WHERE level < previous AND ts >= TIMESTAMP '2024-04-01' GROUP BY ALL
),
latest AS (
    SELECT * FROM series WHERE ts < TIMESTAMP '2024-04-29'
    QUALIFY row_number() OVER (PARTITION BY series, product_id, store_id ORDER BY log_id DESC) = 1
)
SELECT l.series, l.product_id, l.store_id, l.level, coalesce(u.used, 0) AS used,
       CASE WHEN u.used > 0 AND l.level IS NOT NULL THEN greatest(l.level, 0) / (u.used / 28.0) END AS cover_days
FROM latest l
LEFT JOIN uses u ON u.series = l.series AND u.product_id = l.product_id AND u.store_id IS NOT DISTINCT FROM l.store_id
"""
