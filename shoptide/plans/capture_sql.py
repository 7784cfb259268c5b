"""Reference SQL (DuckDB dialect) for the capture-topic and page-access reports."""

CAPTURED_CTE = """
raw_cap AS (
  SELECT seq, ingest_time, value, CASE WHEN json_valid(value) THEN value END AS j FROM cdc_capture),
records AS (
  SELECT seq, json_extract_string(j, '$.source.db') AS database, json_extract_string(j, '$.source.table') AS "table",
    CASE json_extract_string(j, '$.op') WHEN 'r' THEN 'bootstrap-insert' WHEN 'c' THEN 'insert'
      WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS type,
    CASE WHEN json_type(j, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.source.ts_ms') AS BIGINT) // 1000 END AS ts,
    CASE WHEN json_extract_string(j, '$.op') = 'd' THEN json_extract(j, '$.before') ELSE json_extract(j, '$.after') END
      AS data
  FROM raw_cap
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.op') = 'VARCHAR'
    AND json_extract_string(j, '$.op') IN ('r', 'c', 'u', 'd') AND json_type(j, '$.source') = 'OBJECT'),
coupon_latest AS (
  SELECT CAST(json_extract(data, '$.id') AS BIGINT) AS id, arg_max(type, seq) AS type, arg_max(data, seq) AS data
  FROM records WHERE "table" = 'coupon_use' AND json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1),
coupon_state AS (
  SELECT id, TRY_CAST(json_extract_string(data, '$.coupon_id') AS BIGINT) AS coupon_id,
    TRY_CAST(json_extract_string(data, '$.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
    json_extract_string(data, '$.coupon_status') AS coupon_status, json_extract_string(data, '$.get_time') AS get_time,
    json_extract_string(data, '$.using_time') AS using_time
  FROM coupon_latest WHERE type <> 'delete')
"""

CHANGE_CAPTURE_SQL = "WITH " + CAPTURED_CTE + """
SELECT seq, database, "table", type, ts,
  CASE WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.id') AS BIGINT) END AS data_id,
  CASE WHEN json_type(data) = 'OBJECT' THEN list_sort(json_keys(data)) END AS data_keys
FROM records
"""

CAPTURE_ROUTE_SQL = "WITH " + CAPTURED_CTE + """
, valid AS (
  SELECT seq, "table" AS tbl, CASE WHEN type = 'bootstrap-insert' THEN 'insert' ELSE type END AS op_type,
         json_keys(data) AS data_keys
  FROM records WHERE "table" IS NOT NULL AND json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0)
SELECT seq, r.source_table, r.operate_type, r.sink_type, r.sink_table,
  list_sort(CASE WHEN coalesce(r.sink_columns, '') = '' THEN data_keys
       ELSE list_filter(data_keys, lambda k: list_contains(string_split(r.sink_columns, ','), k)) END) AS columns
FROM valid v JOIN table_process r ON v.tbl = r.source_table AND v.op_type = r.operate_type
WHERE r.sink_type IN ('kafka', 'hbase')
"""

COUPON_USE_STATE_SQL = "WITH " + CAPTURED_CTE + "SELECT * FROM coupon_state"

COUPON_REDEMPTION_DAILY_SQL = "WITH " + CAPTURED_CTE + """
SELECT substr(get_time, 1, 10) AS grant_day, coupon_id, count(*) AS granted,
       count(*) FILTER (WHERE coupon_status = '1402') AS used,
       count(*) FILTER (WHERE coupon_status = '1402') / count(*)::DOUBLE AS use_rate
FROM coupon_state GROUP BY 1, 2
"""

REGION_PV_SQL = """
SELECT region, to_timestamp((epoch_ms(access_time) // 120000) * 120) AS win_start,
       to_timestamp((epoch_ms(access_time) // 120000) * 120 + 120) AS win_end, count(region) AS pv
FROM page_access GROUP BY 1, 2, 3
"""

REGION_PV_DAILY_SQL = """
SELECT CAST(to_timestamp(epoch_ms(access_time) // 86400000 * 86400) AS DATE) AS day, region, count(*) AS pv,
       count(DISTINCT user_id) AS users
FROM page_access GROUP BY 1, 2
"""


def _coupon_order_join() -> str:
    from shoptide.plans.changes_sql import ORDERS_CTE, ROUTED_CHANGES_CTE
    return ("WITH " + CAPTURED_CTE + "," + ROUTED_CHANGES_CTE + ORDERS_CTE + """
, first_headers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY header_seq) AS rn
                                   FROM ok_headers) WHERE rn = 1)
SELECT g.id, g.order_id, h.order_id IS NOT NULL AS order_found,
       CASE WHEN h.order_id IS NOT NULL THEN h.user_id IS NOT DISTINCT FROM g.user_id END AS same_user,
       h.total_amount AS order_total
FROM coupon_state g LEFT JOIN first_headers h ON h.order_id = g.order_id
WHERE g.order_id IS NOT NULL
""")


COUPON_ORDER_JOIN_SQL = _coupon_order_join()
