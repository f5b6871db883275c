"""Period reports as SQL table functions: ``SELECT ... FROM stock_availability(from_ts, to_ts)``.

What doesn't depend on a period (level changes with thresholds, the assortment, eligible sale
periods) is registered as temporary views built by the library's operators. The functions add
the period in SQL, so any bounds can be given where the report is used, and Spark plans the
call like any other subquery. A period needs ``from_ts < to_ts``; otherwise the query fails.

Outages and sales are swept per pair and day of the period: each interval is cut at the days'
ends, so that a pair with very many readings is spread over as many tasks as the period has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_PERIOD, SNAPSHOT_SLOT_SECONDS, Period
from shelfscope.functions.numeric import is_true
from shelfscope.operators.assortment import active_assortment, active_stores, hub_unit_threshold, store_unit_threshold
from shelfscope.operators.sale import eligible_listings
from shelfscope.operators.stock import series_levels
from shelfscope.sources.tables import Tables

DAY_MICROS = 86_400_000_000

PERIOD = """
p AS (
    SELECT f, t, timestampdiff(MICROSECOND, f, t) AS micros
    FROM (SELECT CASE WHEN from_ts < to_ts THEN from_ts ELSE raise_error('the period needs from_ts < to_ts') END AS f, to_ts AS t)
    WHERE f IS NOT NULL
)"""

# Outages of the assortment's stores and hub, logged or filled in, and its sale periods, as microseconds of the period.
COVERS = f"""
WITH {PERIOD},
readings AS (
    SELECT r.series, r.product_id, r.store_key, r.log_id, r.ts, r.level, least(coalesce(r.next_ts, p.t), p.t) AS until,
           coalesce(r.level < r.threshold, false) AND coalesce(r.next_ts, p.t) >= greatest(p.f, r.ts) AS is_out
    FROM report_levels r JOIN p ON r.ts < p.t
),
seen AS (
    SELECT series, product_id, store_key, bool_or(is_out) AS was_out, max_by(struct(ts, level), log_id) AS last
    FROM readings GROUP BY series, product_id, store_key
),
filled AS (
    SELECT a.product_id, a.store_id, p.f, p.t,
           NOT coalesce(s.was_out, false) AND coalesce(s.last.ts, p.f) <= p.f AND coalesce(s.last.level, 0) < a.store_threshold AS store_empty,
           NOT coalesce(h.was_out, false) AND coalesce(IF(s.last IS NULL, NULL, h.last.ts), p.f) <= p.f
               AND coalesce(IF(s.last IS NULL, NULL, h.last.level), 0) < a.hub_threshold AS hub_empty
    FROM report_assortment a JOIN p ON true
    LEFT JOIN seen s ON s.series = 'STORE' AND s.product_id = a.product_id AND s.store_key = a.store_id
    LEFT JOIN seen h ON h.series = 'HUB' AND h.product_id = a.product_id
),
covers AS (
    SELECT r.product_id, r.store_key AS store_id, 'STORE' AS side, r.ts AS s, r.until AS e
    FROM readings r LEFT SEMI JOIN report_assortment a ON a.product_id = r.product_id AND a.store_id = r.store_key
    WHERE r.series = 'STORE' AND r.is_out
    UNION ALL
    SELECT r.product_id, a.store_id, 'HUB', r.ts, r.until
    FROM (SELECT DISTINCT product_id, ts, until FROM readings WHERE series = 'HUB' AND is_out) r
    JOIN report_assortment a ON a.product_id = r.product_id
    UNION ALL SELECT product_id, store_id, 'STORE', f, t FROM filled WHERE store_empty
    UNION ALL SELECT product_id, store_id, 'HUB', f, t FROM filled WHERE hub_empty
    UNION ALL
    SELECT o.product_id, o.store_id, 'SALE', o.start_ts, coalesce(o.end_ts, p.t) FROM report_sales o JOIN p ON o.start_ts < p.t
),
within AS (
    SELECT c.product_id, c.store_id, c.side,
           greatest(timestampdiff(MICROSECOND, p.f, c.s), 0) AS s, least(timestampdiff(MICROSECOND, p.f, c.e), p.micros) AS e
    FROM covers c JOIN p ON true
),
days AS (
    SELECT product_id, store_id, side, day, greatest(s, day * {DAY_MICROS}) AS s, least(e, (day + 1) * {DAY_MICROS}) AS e
    FROM within LATERAL VIEW explode(sequence(s div {DAY_MICROS}, (e - 1) div {DAY_MICROS})) AS day
    WHERE s < e
),
turns AS (
    SELECT product_id, store_id, day, turn.at, IF(side = 'STORE', turn.n, 0) AS store, IF(side = 'HUB', turn.n, 0) AS hub,
           IF(side = 'SALE', turn.n, 0) AS sale
    FROM days LATERAL VIEW explode(array(struct(s AS at, 1 AS n), struct(e AS at, -1 AS n))) AS turn
),
stretches AS (
    SELECT product_id, store_id, sum(store) OVER so_far AS store, sum(hub) OVER so_far AS hub, sum(sale) OVER so_far AS sale,
           lead(at) OVER (PARTITION BY product_id, store_id, day ORDER BY at) - at AS micros
    FROM turns
    WINDOW so_far AS (PARTITION BY product_id, store_id, day ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

SALE_STOCK_MISMATCH = COVERS + """,
sums AS (
    SELECT product_id, store_id,
           sum(IF(sale > 0, micros, 0)) AS offered,
           sum(IF(store > 0 AND hub > 0, micros, 0)) AS out,
           sum(IF(sale > 0 AND store > 0 AND hub > 0, micros, 0)) AS both
    FROM stretches GROUP BY product_id, store_id
)
SELECT a.product_id, a.store_id,
       coalesce(x.both, 0) / 1e6D AS offered_out,
       coalesce(x.offered - x.both, 0) / 1e6D AS offered_in,
       (p.micros - coalesce(x.offered + x.out - x.both, 0)) / 1e6D AS hidden_in,
       coalesce(x.out - x.both, 0) / 1e6D AS hidden_out
FROM report_assortment a JOIN p ON true
LEFT JOIN sums x ON x.product_id = a.product_id AND x.store_id = a.store_id
"""

STOCK_AVAILABILITY = COVERS + """,
joint AS (SELECT product_id, sum(micros * store * hub) AS micros FROM stretches GROUP BY product_id),
products AS (SELECT DISTINCT product_id, name FROM report_assortment)
SELECT a.product_id, a.name, 100.0D * (1.0D - coalesce(j.micros, 0) / (n.stores * p.micros * 1.0D)) AS psb
FROM products a JOIN p ON true JOIN report_stores n ON true LEFT JOIN joint j ON j.product_id = a.product_id
"""

# Shares are rounded half up in hundredths of a percent, on whole numbers.
SALE_AVAILABILITY = f"""
WITH {PERIOD},
adjusted AS (
    SELECT o.product_id, o.store_id, p.f, p.t,
           IF(o.start_ts < p.f AND (o.end_ts IS NULL OR o.end_ts > p.t OR (o.end_ts > p.f AND o.end_ts < p.t)),
              CAST(date_trunc('HOUR', p.f) AS TIMESTAMP_NTZ), o.start_ts) AS s,
           IF(o.start_ts < p.t AND (o.end_ts IS NULL OR o.end_ts > p.t), CAST(date_trunc('HOUR', p.t) AS TIMESTAMP_NTZ), o.end_ts) AS e
    FROM (SELECT DISTINCT * FROM report_sales) o JOIN p ON true
),
on_sale AS (
    SELECT product_id, store_id, sum(timestampdiff(MICROSECOND, s, e)) AS micros
    FROM adjusted WHERE s >= f AND e <= t GROUP BY product_id, store_id
),
regular AS (
    SELECT product_id, sum(CAST((2 * n * {SNAPSHOT_SLOT_SECONDS * 10_000_000_000}BD + micros) div (2 * micros) AS BIGINT)) AS cents
    FROM (
        SELECT s.product_id, s.store_id, p.micros, count_if(s.ab) AS n
        FROM (SELECT DISTINCT * FROM report_samples) s JOIN p ON s.ts >= p.f AND s.ts < p.t
        GROUP BY s.product_id, s.store_id, p.micros
    ) GROUP BY product_id
),
shares AS (
    SELECT a.product_id, a.name, p.micros * n.stores AS whole, n.stores, sum(coalesce(x.micros, 0)) * 10000BD AS part
    FROM report_assortment a JOIN p ON true JOIN report_stores n ON true
    LEFT JOIN on_sale x ON x.product_id = a.product_id AND x.store_id = a.store_id
    GROUP BY a.product_id, a.name, p.micros, n.stores
),
rounded AS (
    SELECT product_id, name, stores, sign(part) * ((2 * abs(part) + whole) div (2 * whole)) AS cents FROM shares
)
SELECT r.product_id, r.name, r.cents / 100.0D AS pv_ab,
       IF(g.cents IS NULL, NULL, greatest(0, floor((2 * (r.cents * r.stores - g.cents) + r.stores) / (2.0D * r.stores)))) / 100.0D AS pv
FROM rounded r LEFT JOIN regular g ON g.product_id = r.product_id
"""

FUNCTIONS = {
    "sale_stock_mismatch": (
        "product_id BIGINT, store_id BIGINT, offered_out DOUBLE, offered_in DOUBLE, hidden_in DOUBLE, hidden_out DOUBLE",
        SALE_STOCK_MISMATCH,
    ),
    "stock_availability": ("product_id BIGINT, name STRING, psb DOUBLE", STOCK_AVAILABILITY),
    "sale_availability": ("product_id BIGINT, name STRING, pv_ab DOUBLE, pv DOUBLE", SALE_AVAILABILITY),
}


def register_report_functions(spark: SparkSession, path: str) -> list[str]:
    """Make the period reports over the tables under ``path`` callable in this session's SQL."""
    t = Tables(spark, path)
    one = F.lit(1.0)
    pairs = (
        active_assortment(t)
        .join(store_unit_threshold(t).withColumnRenamed("threshold", "store_threshold"), ["product_id", "store_id"], "left")
        .join(hub_unit_threshold(t).withColumnRenamed("threshold", "hub_threshold"), "product_id", "left")
        .withColumns({c: F.coalesce(c, one) for c in ("store_threshold", "hub_threshold")})
    )
    listed = t.store_items.select("item_id", "product_id", "store_id").join(t.products.select("product_id"), "product_id", "left_semi")
    samples = t.sale_samples.join(listed, "item_id").select("item_id", "product_id", "store_id", "ts", is_true(F.col("ab")).alias("ab"), "instant")
    views = {
        "report_levels": series_levels(t),
        "report_assortment": pairs,
        "report_sales": t.sale_periods.join(eligible_listings(t), "item_id"),
        "report_samples": samples,
        "report_stores": active_stores(t).agg(F.count(F.lit(1)).alias("stores")),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    for name, (columns, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(from_ts TIMESTAMP_NTZ, to_ts TIMESTAMP_NTZ) RETURNS TABLE ({columns}) RETURN {body}"
        )
    return list(FUNCTIONS)


def report(spark: SparkSession, path: str, name: str, period: Period) -> DataFrame:
    """One of the reports for a period, through its SQL function."""
    register_report_functions(spark, path)
    return spark.sql(f"SELECT * FROM {name}(:start, :end)", args={"start": period.start, "end": period.end})


def sale_stock_mismatch(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Per assortment pair, seconds on sale while out of stock, on sale and in stock, and the same off sale."""
    period = Period.of(DEFAULT_PERIOD.start if start is None else start, DEFAULT_PERIOD.end if end is None else end)
    return report(spark, path, "sale_stock_mismatch", period)
