"""DuckDB statements of the order and quote queries, written directly from their definitions.

Used by tests to check the Spark plans over the same parquet tables. Half-even rounding of
money is done on scaled integers, since DuckDB divides decimals as doubles.
"""

from shelfscope.config import TRANSITIONS

_LEGAL_ROWS = ", ".join(f"('{a}', '{s}', '{d}')" for a, s, d in TRANSITIONS)

# Distinct commands with normalized actions, orders with their blocking flag, the legal
# moves, every non-item command checked, and each order's first lifecycle command.
ORDER_STEPS = f"""
WITH legal(action, from_status, to_status) AS (VALUES {_LEGAL_ROWS}),
cmds AS (
    SELECT command_id, order_id, lower(trim(action)) AS action, ts
    FROM (SELECT DISTINCT command_id, order_id, action, ts FROM order_commands)
),
orders AS (
    SELECT order_id, status, deliveries, transaction_ids,
           coalesce(len(list_filter(deliveries, lambda d: d.status IN ('FACT', 'SHIPPED'))) > 0, false) AS blocked
    FROM sales_orders
),
checked AS (
    SELECT c.command_id, c.order_id, c.action, c.ts, l.to_status,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN c.action NOT IN ('reserve', 'release', 'confirm', 'pay', 'cancel', 'delete') THEN 'unknown_action'
                WHEN l.to_status IS NULL THEN 'illegal_transition'
                WHEN c.action = 'cancel' AND o.blocked THEN 'not_cancelable' END AS reason
    FROM cmds c
    LEFT JOIN orders o ON o.order_id = c.order_id
    LEFT JOIN legal l ON l.action = c.action AND l.from_status = o.status
    WHERE c.action <> 'upsert_item'
),
firsts AS (
    SELECT * FROM checked
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, command_id) = 1
),
accepted AS (SELECT * FROM firsts WHERE reason IS NULL),
item_counts AS (
    SELECT order_id, count(*) AS n_items, count(*) FILTER (WHERE amount = 0) AS n_zero FROM order_items GROUP BY order_id
)
"""

VALIDATE_TRANSITIONS_SQL = ORDER_STEPS + """
SELECT command_id, order_id, action, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN to_status END AS new_status, reason
FROM checked
"""

COMMAND_REJECTION_REPORT_SQL = ORDER_STEPS + """
SELECT action, reason, count(*) AS commands FROM checked GROUP BY action, reason
"""

RESERVE_ORDERS_SQL = ORDER_STEPS + """
SELECT a.order_id, 'RESERVED' AS status, a.ts AS status_updated_at, a.ts + INTERVAL 1 HOUR AS reserved_until,
       coalesce(ic.n_zero, 0) AS items_deleted, coalesce(ic.n_items, 0) - coalesce(ic.n_zero, 0) AS items_reserved
FROM accepted a LEFT JOIN item_counts ic ON ic.order_id = a.order_id
WHERE a.action = 'reserve'
"""

RELEASE_ORDERS_SQL = ORDER_STEPS + """
SELECT a.order_id, 'DRAFT' AS status, a.ts AS status_updated_at, CAST(NULL AS TIMESTAMP) AS reserved_until,
       coalesce(ic.n_items, 0) AS items_reset
FROM accepted a LEFT JOIN item_counts ic ON ic.order_id = a.order_id
WHERE a.action = 'release'
"""

PAY_ORDERS_SQL = ORDER_STEPS + """
SELECT a.order_id, 'PAID' AS status, a.ts AS status_updated_at,
       list_sort(list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id,
           'status': CASE WHEN d.status = 'CANCELED' THEN d.status ELSE 'PAID' END})) AS deliveries
FROM accepted a JOIN orders o ON o.order_id = a.order_id
WHERE a.action = 'pay'
"""

CANCEL_ORDERS_SQL = ORDER_STEPS + """
SELECT a.order_id, 'CANCELED' AS status, a.ts AS status_updated_at,
       CAST(coalesce(len(o.transaction_ids), 0) AS INTEGER) AS transactions_removed,
       list_sort(list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id, 'status': 'CANCELED'})) AS deliveries
FROM accepted a JOIN orders o ON o.order_id = a.order_id
WHERE a.action = 'cancel'
"""

DELETE_ORDERS_SQL = ORDER_STEPS + """
SELECT a.order_id, 'DELETED' AS status, a.ts AS status_updated_at,
       list_sort(list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id, 'status': 'DELETED'})) AS deliveries
FROM accepted a JOIN orders o ON o.order_id = a.order_id
WHERE a.action = 'delete'
"""

ORDER_STATUS_FLAGS_SQL = ORDER_STEPS + """
SELECT order_id, status = 'CONFIRMED' AS is_confirmed, status IN ('CONFIRMED', 'IN_PROGRESS', 'PAID') AS holds_stock,
       status IN ('DRAFT', 'RESERVED') AS is_editable, NOT blocked AS is_cancelable
FROM orders
"""

DELIVERY_CANDIDATES_SQL = """
SELECT order_id, organization_id, created_at FROM sales_orders WHERE status = 'DRAFT'
"""

RESERVED_STOCK_BY_PRODUCT_SQL = """
SELECT i.product_id, sum(i.amount) AS held_amount, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN sales_orders o ON o.order_id = i.order_id
WHERE o.status IN ('CONFIRMED', 'IN_PROGRESS', 'PAID')
GROUP BY i.product_id
"""

CLIENT_ORDER_SUMMARY_SQL = """
WITH totals AS (SELECT order_id, sum("sum") AS total FROM order_items GROUP BY order_id)
SELECT o.organization_id, trim(any_value(org.title)) AS title, count(*) AS orders,
       count(*) FILTER (WHERE o.status IN ('DRAFT', 'RESERVED')) AS editable,
       count(*) FILTER (WHERE o.status IN ('CONFIRMED', 'IN_PROGRESS', 'PAID')) AS holding,
       coalesce(sum(t.total) FILTER (WHERE o.status IN ('CONFIRMED', 'IN_PROGRESS', 'PAID')), 0) AS held_value
FROM sales_orders o
LEFT JOIN totals t ON t.order_id = o.order_id
LEFT JOIN organizations org ON org.organization_id = o.organization_id
GROUP BY o.organization_id
"""

# Line totals in scaled integers: price in cents times amount in thousandths is the sum
# in units of 1e-5; VAT in units of 1e-4 is sum_cents * vat_hundredths * 100 / (10000 + vat_hundredths).
ITEM_TOTAL_STEPS = """
WITH scaled AS (
    SELECT item_id, order_id, "sum" AS stored_sum, vat_sum AS stored_vat_sum,
           CAST(round(price * 100) AS HUGEINT) * CAST(round(amount * 1000) AS HUGEINT) AS p5,
           CAST(round(vat * 100) AS HUGEINT) AS v
    FROM order_items
),
cents AS (
    SELECT *, sign(p5) * (abs(p5) // 1000 + CASE WHEN abs(p5) % 1000 > 500
                                                 OR (abs(p5) % 1000 = 500 AND (abs(p5) // 1000) % 2 = 1) THEN 1 ELSE 0 END) AS s2
    FROM scaled
),
vat AS (
    SELECT *, s2 * v * 100 AS n, 10000 + v AS d FROM cents
),
totals AS (
    SELECT item_id, order_id, stored_sum, stored_vat_sum,
           CAST(s2 AS DECIMAL(38, 0)) / 100 AS sum2,
           CAST(sign(n) * (abs(n) // d + CASE WHEN 2 * (abs(n) % d) > d
                                              OR (2 * (abs(n) % d) = d AND (abs(n) // d) % 2 = 1) THEN 1 ELSE 0 END)
                AS DECIMAL(38, 0)) / 10000 AS vat4
    FROM vat
)
"""

RECOMPUTE_ITEM_TOTALS_SQL = ITEM_TOTAL_STEPS + """
SELECT item_id, CAST(sum2 AS DECIMAL(28, 2)) AS "sum", CAST(vat4 AS DECIMAL(30, 4)) AS vat_sum FROM totals
"""

STALE_ITEM_TOTALS_SQL = ITEM_TOTAL_STEPS + """
SELECT item_id, order_id, stored_sum, CAST(sum2 AS DECIMAL(28, 2)) AS "sum", stored_vat_sum, CAST(vat4 AS DECIMAL(30, 4)) AS vat_sum
FROM totals
WHERE stored_sum IS DISTINCT FROM CAST(sum2 AS DECIMAL(28, 2)) OR stored_vat_sum IS DISTINCT FROM CAST(vat4 AS DECIMAL(30, 4))
"""

QUOTE_PAGES_SQL = """
WITH lines AS (
    SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY item_id) AS INTEGER) AS line_no,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM order_items
),
placed AS (
    SELECT order_id, line_no, n,
           CASE WHEN line_no <= 30 THEN 1 ELSE 2 + (line_no - 31) // 42 END AS page,
           CASE WHEN line_no <= 30 THEN 13 + line_no ELSE 44 * (1 + (line_no - 31) // 42) + 2 + (line_no - 31) % 42 END AS sheet_row,
           CASE WHEN n + 1 <= 30 THEN 13 + n + 1 ELSE 44 * (1 + (n - 30) // 42) + 2 + (n - 30) % 42 END AS next_row
    FROM lines
)
SELECT order_id, line_no, CAST(page AS INTEGER) AS page, CAST(sheet_row AS INTEGER) AS sheet_row,
       CAST(ceil((next_row + 6) / 44.0) AS INTEGER) AS page_count
FROM placed
"""

# Quote lines: total exactly, VAT per percent point rounded half to even to cents (on
# scaled integers), times the rate; expiry printed in UTC+3.
QUOTE_STEPS = """
WITH lines AS (
    SELECT i.order_id, CAST(row_number() OVER (PARTITION BY i.order_id ORDER BY i.item_id) AS INTEGER) AS line_no,
           i.item_id, p.code, p.name AS title, i.amount, p.package_price AS price, p.vat AS vat_rate,
           p.package_price * i.amount AS total, p.price_valid_until,
           CAST(round(p.package_price * 100) AS HUGEINT) * CAST(round(i.amount * 1000) AS HUGEINT) AS t5,
           CAST(round(p.vat * 100) AS HUGEINT) AS rr
    FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
),
priced AS (
    SELECT *, 10 * (10000 + rr) AS d FROM lines
),
vat AS (
    SELECT *,
           sign(t5) * (abs(t5) // d + CASE WHEN 2 * (abs(t5) % d) > d OR (2 * (abs(t5) % d) = d AND (abs(t5) // d) % 2 = 1)
                                           THEN 1 ELSE 0 END) * rr AS vat4
    FROM priced
),
quote_lines AS (
    SELECT order_id, line_no, item_id, code, title, amount, price, total,
           CAST(vat4 AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS vat,
           strftime(price_valid_until + INTERVAL 3 HOUR, '%d.%m.%Y') AS expiry, vat_rate, t5, vat4
    FROM vat
)
"""

QUOTE_LINES_SQL = QUOTE_STEPS + """
SELECT order_id, line_no, item_id, code, title, amount, price, total, vat, expiry FROM quote_lines
"""

QUOTE_TOTALS_SQL = QUOTE_STEPS + """,
sums AS (SELECT order_id, sum(t5) AS t5, sum(vat4) AS v4 FROM quote_lines GROUP BY order_id),
rounded AS (
    SELECT o.order_id,
           coalesce(sign(s.t5) * (abs(s.t5) // 100 + CASE WHEN abs(s.t5) % 100 > 50 OR (abs(s.t5) % 100 = 50 AND (abs(s.t5) // 100) % 2 = 1)
                                                       THEN 1 ELSE 0 END), 0) AS t3,
           coalesce(sign(s.v4) * (abs(s.v4) // 10 + CASE WHEN abs(s.v4) % 10 > 5 OR (abs(s.v4) % 10 = 5 AND (abs(s.v4) // 10) % 2 = 1)
                                                      THEN 1 ELSE 0 END), 0) AS v3
    FROM sales_orders o LEFT JOIN sums s ON s.order_id = o.order_id
)
SELECT order_id, CAST(t3 AS DOUBLE) / 1000.0 AS total, CAST(v3 AS DOUBLE) / 1000.0 AS vat,
       printf('%.2f', CAST(t3 AS DOUBLE) / 1000.0) || ' руб.' AS total_text,
       printf('%.2f', CAST(v3 AS DOUBLE) / 1000.0) || ' руб.' AS vat_text
FROM rounded
"""

QUOTE_HEADERS_SQL = """
SELECT o.order_id,
       'Заказ №' || CAST(o.order_id AS VARCHAR) || ' от ' || strftime(o.created_at, '%d.%m.%Y %H:%M') AS heading,
       'Покупатель: ' || org.title AS buyer,
       '' AS seller,
       'https://orders.example.test/dashboard/orders/' || CAST(o.order_id AS VARCHAR) || '/creation' AS link
FROM sales_orders o LEFT JOIN organizations org ON org.organization_id = o.organization_id
"""

EXPORT_QUOTES_SQL = QUOTE_STEPS + """
SELECT q.order_id, q.line_no, q.code, q.title, q.amount, q.price, q.total, q.vat, q.expiry,
       CAST(CASE WHEN q.line_no <= 30 THEN 1 ELSE 2 + (q.line_no - 31) // 42 END AS INTEGER) AS page,
       CAST(CASE WHEN q.line_no <= 30 THEN 13 + q.line_no ELSE 44 * (1 + (q.line_no - 31) // 42) + 2 + (q.line_no - 31) % 42 END
            AS INTEGER) AS sheet_row
FROM quote_lines q
"""

ORDER_VALUE_BY_VAT_RATE_SQL = QUOTE_STEPS + """
SELECT o.status, q.vat_rate, count(*) AS lines, sum(q.total) AS total, sum(q.vat) AS vat
FROM quote_lines q JOIN sales_orders o ON o.order_id = q.order_id
GROUP BY o.status, q.vat_rate
"""

CONFIRM_ORDERS_SQL = ORDER_STEPS + """,
repriced AS (
    SELECT i.order_id, i.item_id, i.amount, i."sum" AS stored_sum, i.vat_sum AS stored_vat_sum,
           p.package_price AS price, p.vat AS vat,
           p.package_price IS DISTINCT FROM i.price AS price_changed, p.vat IS DISTINCT FROM i.vat AS vat_changed,
           CAST(round(p.package_price * 100) AS HUGEINT) * CAST(round(i.amount * 1000) AS HUGEINT) AS p5,
           CAST(round(p.vat * 100) AS HUGEINT) AS v
    FROM order_items i
    JOIN accepted a ON a.order_id = i.order_id AND a.action = 'confirm'
    LEFT JOIN products p ON p.product_id = i.product_id
    WHERE i.amount <> 0
),
new_sum AS (
    SELECT *, CASE WHEN price_changed THEN
                sign(p5) * (abs(p5) // 1000 + CASE WHEN abs(p5) % 1000 > 500 OR (abs(p5) % 1000 = 500 AND (abs(p5) // 1000) % 2 = 1)
                                                   THEN 1 ELSE 0 END)
              ELSE CAST(round(stored_sum * 100) AS HUGEINT) END AS s2
    FROM repriced
),
new_vat AS (SELECT *, s2 * v * 100 AS n, 10000 + v AS d FROM new_sum)
SELECT order_id, item_id, price, vat,
       CAST(CAST(s2 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2)) AS "sum",
       CASE WHEN price_changed AND vat_changed THEN
            CAST(CAST(sign(n) * (abs(n) // d + CASE WHEN 2 * (abs(n) % d) > d OR (2 * (abs(n) % d) = d AND (abs(n) // d) % 2 = 1)
                                                    THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(30, 4))
            ELSE stored_vat_sum END AS vat_sum
FROM new_vat
"""

APPLY_ORDER_COMMANDS_SQL = ORDER_STEPS + """
SELECT o.order_id,
       coalesce(a.to_status, o.status) AS status,
       CASE WHEN a.action IS NOT NULL THEN a.ts ELSE so.status_updated_at END AS status_updated_at,
       CASE WHEN a.action = 'reserve' THEN a.ts + INTERVAL 1 HOUR
            WHEN a.action = 'release' THEN NULL ELSE so.reserved_until END AS reserved_until,
       list_sort(CASE WHEN a.action = 'pay' THEN list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id,
                          'status': CASE WHEN d.status = 'CANCELED' THEN d.status ELSE 'PAID' END})
                      WHEN a.action = 'cancel' THEN list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id, 'status': 'CANCELED'})
                      WHEN a.action = 'delete' THEN list_transform(o.deliveries, lambda d: {'delivery_id': d.delivery_id, 'status': 'DELETED'})
                      ELSE o.deliveries END) AS deliveries,
       CASE WHEN a.action = 'cancel' THEN CAST([] AS BIGINT[]) ELSE o.transaction_ids END AS transaction_ids
FROM orders o
JOIN sales_orders so ON so.order_id = o.order_id
LEFT JOIN accepted a ON a.order_id = o.order_id
"""

ORDER_DETAILS_SQL = """
WITH lines AS (
    SELECT order_id, sum("sum") AS total,
           list({'item_id': item_id, 'product_id': product_id, 'amount': amount, 'price': price, 'vat': vat,
                 'sum': "sum", 'vat_sum': vat_sum, 'status': status} ORDER BY item_id) AS items
    FROM order_items GROUP BY order_id
)
SELECT o.order_id, o.organization_id, o.manager_id, o.status, l.total,
       coalesce(l.items, []) AS items,
       coalesce(list_sort(o.document_ids), CAST([] AS BIGINT[])) AS document_ids,
       coalesce(list_sort(list_transform(o.deliveries, lambda d: d.delivery_id)), CAST([] AS BIGINT[])) AS delivery_ids
FROM sales_orders o LEFT JOIN lines l ON l.order_id = o.order_id
"""

APPLY_ITEM_CHANGES_SQL = """
WITH cmds AS (
    SELECT DISTINCT command_id, order_id, lower(trim(action)) AS action, ts, item FROM order_commands
),
ups AS (
    SELECT c.command_id, c.order_id, c.ts, c.item.item_id AS item_id, c.item.product_id AS product_id,
           c.item.amount AS amount, c.item.price AS new_price, c.item.vat AS new_vat
    FROM cmds c
    WHERE c.action = 'upsert_item' AND c.order_id IN (SELECT order_id FROM sales_orders) AND c.item.item_id IS NOT NULL
),
owned AS (
    SELECT u.* FROM ups u LEFT JOIN order_items i ON i.item_id = u.item_id
    WHERE i.item_id IS NULL OR i.order_id = u.order_id
),
latest AS (SELECT * FROM owned QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, command_id DESC) = 1),
priced AS (
    SELECT l.item_id, l.order_id, l.product_id, l.amount,
           coalesce(l.new_price, p.package_price) AS price, coalesce(l.new_vat, p.vat) AS vat,
           i.item_id IS NULL AS is_new, i.price AS old_price, i.vat AS old_vat, i."sum" AS old_sum, i.vat_sum AS old_vat_sum,
           i.status AS old_status, o.status AS order_status
    FROM latest l
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN order_items i ON i.item_id = l.item_id
    LEFT JOIN sales_orders o ON o.order_id = l.order_id
),
flags AS (
    SELECT *, is_new OR price IS DISTINCT FROM old_price AS price_changed, is_new OR vat IS DISTINCT FROM old_vat AS vat_changed,
           CAST(round(price * 100) AS HUGEINT) * CAST(round(amount * 1000) AS HUGEINT) AS p5, CAST(round(vat * 100) AS HUGEINT) AS v
    FROM priced
),
sums AS (
    SELECT *, CASE WHEN price_changed THEN
                sign(p5) * (abs(p5) // 1000 + CASE WHEN abs(p5) % 1000 > 500 OR (abs(p5) % 1000 = 500 AND (abs(p5) // 1000) % 2 = 1)
                                                   THEN 1 ELSE 0 END)
              ELSE CAST(round(old_sum * 100) AS HUGEINT) END AS s2
    FROM flags
),
vats AS (SELECT *, s2 * v * 100 AS n, 10000 + v AS d FROM sums)
SELECT item_id, order_id, product_id, amount, price, vat,
       CAST(CAST(s2 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2)) AS "sum",
       CASE WHEN price_changed AND vat_changed THEN
            CAST(CAST(sign(n) * (abs(n) // d + CASE WHEN 2 * (abs(n) % d) > d OR (2 * (abs(n) % d) = d AND (abs(n) // d) % 2 = 1)
                                                    THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(30, 4))
            ELSE old_vat_sum END AS vat_sum,
       CASE WHEN is_new THEN CASE WHEN order_status = 'RESERVED' THEN 'RESERVE' ELSE 'NEW' END ELSE old_status END AS status
FROM vats
"""

# Replay: each order's distinct commands in (ts, command_id) order, stepped through the
# state machine by a recursive query, one command per step.
REPLAY_ORDER_COMMANDS_SQL = f"""
WITH RECURSIVE legal(action, from_status, to_status) AS (VALUES {_LEGAL_ROWS}),
cmds AS (
    SELECT DISTINCT command_id, order_id, lower(trim(action)) AS action, ts, item.item_id AS item_id, item.amount AS amount
    FROM order_commands WHERE order_id IN (SELECT order_id FROM sales_orders)
),
seq AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, command_id) AS k FROM cmds),
item_keys AS (
    SELECT order_id, item_id FROM order_items
    UNION SELECT order_id, item_id FROM seq WHERE action = 'upsert_item' AND item_id IS NOT NULL
),
latest_before AS (
    SELECT s.order_id, s.k, ik.item_id, arg_max(u.amount, u.k) AS upserted, max(u.k) AS upserted_at
    FROM seq s
    JOIN item_keys ik ON ik.order_id = s.order_id
    LEFT JOIN seq u ON u.order_id = s.order_id AND u.action = 'upsert_item' AND u.item_id = ik.item_id AND u.k < s.k
    WHERE s.action <> 'upsert_item'
    GROUP BY s.order_id, s.k, ik.item_id
),
nonzero AS (
    SELECT lb.order_id, lb.k,
           bool_or(coalesce(CASE WHEN lb.upserted_at IS NOT NULL THEN lb.upserted ELSE i.amount END, 0) <> 0) AS nz
    FROM latest_before lb LEFT JOIN order_items i ON i.order_id = lb.order_id AND i.item_id = lb.item_id
    GROUP BY lb.order_id, lb.k
),
steps AS (
    SELECT o.order_id, 0 AS k, o.status, o.reserved_until AS deadline, o.status_updated_at AS updated,
           coalesce(len(list_filter(o.deliveries, lambda d: d.status IN ('FACT', 'SHIPPED'))) > 0, false) AS blocked,
           0 AS acc, 0 AS rej
    FROM sales_orders o WHERE o.order_id IN (SELECT order_id FROM seq)
    UNION ALL
    SELECT st.order_id, st.k + 1,
           CASE WHEN c.action <> 'upsert_item' AND l.to_status IS NOT NULL AND NOT (c.action = 'cancel' AND st.blocked)
                THEN l.to_status ELSE st.status END,
           CASE WHEN c.action = 'upsert_item' THEN
                     CASE WHEN st.status = 'RESERVED' AND st.deadline IS NOT NULL THEN c.ts + INTERVAL 1 HOUR ELSE st.deadline END
                WHEN l.to_status IS NULL OR (c.action = 'cancel' AND st.blocked) THEN st.deadline
                WHEN c.action = 'reserve' THEN c.ts + INTERVAL 1 HOUR
                WHEN c.action = 'release' THEN NULL
                WHEN c.action = 'confirm' AND st.status = 'RESERVED' AND coalesce(nz.nz, false) AND st.deadline IS NOT NULL
                     THEN c.ts + INTERVAL 1 HOUR
                ELSE st.deadline END,
           CASE WHEN c.action <> 'upsert_item' AND l.to_status IS NOT NULL AND NOT (c.action = 'cancel' AND st.blocked)
                THEN c.ts ELSE st.updated END,
           CASE WHEN c.action IN ('pay', 'cancel', 'delete') AND l.to_status IS NOT NULL AND NOT (c.action = 'cancel' AND st.blocked)
                THEN false ELSE st.blocked END,
           st.acc + CASE WHEN c.action = 'upsert_item' OR (l.to_status IS NOT NULL AND NOT (c.action = 'cancel' AND st.blocked))
                         THEN 1 ELSE 0 END,
           st.rej + CASE WHEN c.action = 'upsert_item' OR (l.to_status IS NOT NULL AND NOT (c.action = 'cancel' AND st.blocked))
                         THEN 0 ELSE 1 END
    FROM steps st
    JOIN seq c ON c.order_id = st.order_id AND c.k = st.k + 1
    LEFT JOIN legal l ON l.action = c.action AND l.from_status = st.status
    LEFT JOIN nonzero nz ON nz.order_id = c.order_id AND nz.k = c.k
)
SELECT order_id, status, updated AS status_updated_at, deadline AS reserved_until,
       CAST(acc AS BIGINT) AS n_accepted, CAST(rej AS BIGINT) AS n_rejected
FROM steps
QUALIFY k = max(k) OVER (PARTITION BY order_id)
"""

# The stream's final table equals the replay of the same commands.
STREAM_ORDER_LIFECYCLE_SQL = REPLAY_ORDER_COMMANDS_SQL
