"""Reference SQL (DuckDB dialect) for the customer and product reports."""

from shoptide.plans.changes_sql import ORDERS_CTE, PAYMENTS_CTE, ROUTED_CHANGES_CTE
from shoptide.plans.logs_sql import VALID_LOGS_CTE

DEVICE_IDENTITY_GROUPS_SQL = "WITH RECURSIVE " + VALID_LOGS_CTE + """
, links AS (SELECT DISTINCT json_extract_string(j, '$.common.uid') AS uid, mid FROM logs
            WHERE json_type(j, '$.common.uid') = 'VARCHAR' AND json_extract_string(j, '$.common.uid') <> ''),
  reach AS (SELECT DISTINCT mid, mid AS other FROM links
            UNION SELECT r.mid, b.mid FROM reach r JOIN links a ON a.mid = r.other JOIN links b ON b.uid = a.uid),
  grouped AS (SELECT mid, min(other) AS group_id, count(*) AS devices FROM reach GROUP BY mid),
  counted AS (SELECT group_id, count(DISTINCT uid) AS users FROM grouped JOIN links USING (mid) GROUP BY group_id)
SELECT mid, group_id, devices, users FROM grouped JOIN counted USING (group_id)
"""

BOTH_TOPICS = "WITH " + VALID_LOGS_CTE + ", " + ROUTED_CHANGES_CTE + ORDERS_CTE

ORDER_ATTRIBUTION_SQL = BOTH_TOPICS + """
, orders_once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY header_seq) AS rn FROM ok_headers) WHERE rn = 1),
  touches AS (SELECT seq, ts, mid, page_id, json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.channel') AS channel
              FROM pages WHERE json_type(j, '$.common.uid') = 'VARCHAR'),
  credited AS (
    SELECT * FROM (
      SELECT o.order_id, t.*, row_number() OVER (PARTITION BY o.order_id ORDER BY t.ts DESC, t.seq DESC) AS rn
      FROM orders_once o JOIN touches t ON t.uid = CAST(o.user_id AS VARCHAR)
        AND t.ts BETWEEN o.header_sec * 1000 - 86400000 AND o.header_sec * 1000) WHERE rn = 1)
SELECT o.order_id, o.user_id, o.total_amount, c.seq AS touch_seq, c.ts AS touch_ts, c.mid, c.channel, c.page_id
FROM orders_once o LEFT JOIN credited c USING (order_id)
"""

BOUGHT_TOGETHER_SQL = "WITH " + ROUTED_CHANGES_CTE + ORDERS_CTE + """
, items AS (SELECT DISTINCT order_id, sku_id FROM wide WHERE sku_id IS NOT NULL),
  each AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id),
  both_in AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
              FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM both_in JOIN each a ON a.sku_id = sku_a JOIN each b ON b.sku_id = sku_b
"""

PRODUCT_STATS_SQL = BOTH_TOPICS + PAYMENTS_CTE + """
, paid_orders AS (SELECT h.order_id, min(p.pay_sec) AS pay_sec FROM payments p JOIN ok_headers h
                  ON p.order_id = h.order_id AND p.pay_sec BETWEEN h.header_sec AND h.header_sec + 1800 GROUP BY 1),
  acts AS (SELECT ts, unnest(json_extract(j, '$.actions[*]')) AS el FROM pages WHERE json_type(j, '$.actions') = 'ARRAY'),
  found AS (
    SELECT 'display' AS kind, el, ts AS happened, NULL::DECIMAL(16,2) AS amount FROM displays
    UNION ALL SELECT 'view', json_extract(j, '$.page'), ts, NULL FROM pages WHERE page_id = 'good_detail'
    UNION ALL SELECT json_extract_string(el, '$.action_id'), el,
      CASE WHEN json_type(el, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.ts') AS BIGINT) ELSE ts END, NULL FROM acts),
  events AS (
    SELECT kind, json_extract_string(el, '$.item') AS item, happened, amount FROM found
    WHERE json_extract_string(el, '$.item_type') = 'sku_id' AND json_type(el, '$.item') = 'VARCHAR' AND json_extract_string(el, '$.item') <> ''
      AND kind IN ('display', 'view', 'cart_add', 'favor_add')
    UNION ALL SELECT 'order', CAST(sku_id AS VARCHAR), header_sec * 1000, split_total_amount
      FROM wide_once JOIN (SELECT header_seq, header_sec FROM ok_headers) USING (header_seq) WHERE sku_id IS NOT NULL
    UNION ALL SELECT 'paid', CAST(sku_id AS VARCHAR), pay_sec * 1000, split_total_amount
      FROM wide_once JOIN paid_orders USING (order_id) WHERE sku_id IS NOT NULL)
SELECT to_timestamp(happened // 3600000 * 3600) AS hour_start, item,
  count(*) FILTER (WHERE kind = 'display') AS displays, count(*) FILTER (WHERE kind = 'view') AS views,
  count(*) FILTER (WHERE kind = 'cart_add') AS cart_adds, count(*) FILTER (WHERE kind = 'favor_add') AS favor_adds,
  count(*) FILTER (WHERE kind = 'order') AS order_lines,
  CAST(coalesce(sum(amount) FILTER (WHERE kind = 'order'), 0) AS DECIMAL(26,2)) AS order_amount,
  count(*) FILTER (WHERE kind = 'paid') AS paid_lines,
  CAST(coalesce(sum(amount) FILTER (WHERE kind = 'paid'), 0) AS DECIMAL(26,2)) AS paid_amount
FROM events GROUP BY 1, 2
"""
