"""Reference SQL (DuckDB dialect) for the change-routing, dimension and order reports.

Each constant states over the raw ``base_db`` and ``table_process`` tables
what one report returns.  Tests run them in DuckDB and compare with the Spark
plans.
"""

# Valid changes, their rule match and the keys each rule keeps.
ROUTED_CHANGES_CTE = """
raw_db AS (
  SELECT seq, ingest_time, value, CASE WHEN json_valid(value) THEN value END AS j FROM base_db),
checked_db AS (
  SELECT *, CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.table'), '') <> 'VARCHAR' THEN 'no_table'
      WHEN coalesce(json_type(j, '$.data'), '') <> 'OBJECT' OR len(json_keys(j, '$.data')) = 0 THEN 'no_data'
    END AS reason
  FROM raw_db),
changes AS (
  SELECT seq, ingest_time, j, json_extract_string(j, '$.table') AS tbl,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS typ,
    CASE WHEN typ = 'bootstrap-insert' THEN 'insert' ELSE typ END AS op_type,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts,
    json_keys(j, '$.data') AS data_keys
  FROM checked_db WHERE reason IS NULL),
matched AS (
  SELECT c.*, r.source_table, r.operate_type, r.sink_type, r.sink_table, r.sink_pk, r.sink_columns
  FROM changes c JOIN table_process r ON c.tbl = r.source_table AND c.op_type = r.operate_type),
routed AS (
  SELECT *,
    CASE WHEN coalesce(sink_columns, '') = '' THEN data_keys
         ELSE list_filter(data_keys, lambda k: list_contains(string_split(sink_columns, ','), k)) END AS kept
  FROM matched WHERE sink_type IN ('kafka', 'hbase')),
dim_cells AS (
  SELECT sink_table AS dim_table, seq, ts,
         json_extract_string(j, '$.data."' || coalesce(nullif(sink_pk, ''), 'id') || '"') AS row_key,
         unnest(kept) AS col
  FROM routed
  WHERE sink_type = 'hbase' AND list_contains(kept, coalesce(nullif(sink_pk, ''), 'id'))),
dim_writes AS (
  SELECT d.*, json_extract_string(r.j, '$.data."' || d.col || '"') AS val
  FROM dim_cells d JOIN routed r USING (seq) WHERE d.row_key IS NOT NULL),
dim_state AS (
  SELECT dim_table, row_key, col, arg_max_null(val, seq) AS val FROM dim_writes GROUP BY ALL)
"""


def _with(body: str) -> str:
    return "WITH " + ROUTED_CHANGES_CTE + body


def _int(path: str) -> str:
    """An integer, or text holding only an integer, at ``path`` of the message."""
    return (f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '{path}') AS BIGINT)"
            f" WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '{path}'), '-?[0-9]+')"
            f" THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) END)")


def _kept(col: str, expr: str) -> str:
    return f"(CASE WHEN list_contains(kept, '{col}') THEN {expr} END)"


def _money(col: str) -> str:
    return _kept(col, f"TRY_CAST(json_extract_string(j, '$.data.{col}') AS DECIMAL(16,2))")


def _text(col: str) -> str:
    return _kept(col, f"(CASE WHEN json_type(j, '$.data.{col}') = 'VARCHAR' THEN json_extract_string(j, '$.data.{col}') END)")


def _valid_time(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN epoch(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'))::BIGINT END)")


ORDERS_CTE = f"""
, headers AS (
  SELECT seq AS header_seq, {_kept('id', _int('$.data.id'))} AS order_id,
    coalesce({_kept('order_status', "json_extract_string(j, '$.data.order_status')")},
             {_kept('order_statue', "json_extract_string(j, '$.data.order_statue')")}) AS order_status,
    {_kept('province_id', _int('$.data.province_id'))} AS province_id,
    {_kept('user_id', _int('$.data.user_id'))} AS user_id,
    {_money('total_amount')} AS total_amount, {_money('activity_reduce_amount')} AS activity_reduce_amount,
    {_money('coupon_reduce_amount')} AS coupon_reduce_amount,
    {_money('original_total_amount')} AS original_total_amount, {_money('feight_fee')} AS feight_fee,
    {_text('create_time')} AS create_time, {_valid_time(_text('create_time'))} AS header_sec
  FROM routed WHERE sink_table = 'dwd_order_info'),
  ok_headers AS (SELECT *, strftime(to_timestamp(header_sec), '%Y-%m-%d') AS create_date,
                        strftime(to_timestamp(header_sec), '%H') AS create_hour
                 FROM headers WHERE order_id IS NOT NULL AND header_sec IS NOT NULL),
  lines AS (
  SELECT seq AS line_seq, {_kept('id', _int('$.data.id'))} AS detail_id,
    {_kept('order_id', _int('$.data.order_id'))} AS line_order_id,
    {_kept('sku_id', _int('$.data.sku_id'))} AS sku_id,
    {_kept('sku_name', "json_extract_string(j, '$.data.sku_name')")} AS sku_name,
    {_money('order_price')} AS order_price, {_kept('sku_num', _int('$.data.sku_num'))} AS sku_num,
    {_money('split_total_amount')} AS split_total_amount, {_money('split_activity_amount')} AS split_activity_amount,
    {_money('split_coupon_amount')} AS split_coupon_amount,
    {_valid_time(_text('create_time'))} AS line_sec
  FROM routed WHERE sink_table = 'dwd_order_detail'),
  ok_lines AS (SELECT * FROM lines WHERE detail_id IS NOT NULL AND line_order_id IS NOT NULL AND line_sec IS NOT NULL),
  dim_province AS (
    SELECT row_key, max(val) FILTER (WHERE col = 'name') AS name, max(val) FILTER (WHERE col = 'area_code') AS area_code,
           max(val) FILTER (WHERE col = 'iso_code') AS iso_code, max(val) FILTER (WHERE col = 'iso_3166_2') AS iso_3166_2
    FROM dim_state WHERE dim_table = 'dim_base_province' GROUP BY row_key),
  dim_user AS (
    SELECT row_key, max(val) FILTER (WHERE col = 'gender') AS gender, max(val) FILTER (WHERE col = 'birthday') AS birthday,
           max(val) FILTER (WHERE col = 'user_level') AS user_level
    FROM dim_state WHERE dim_table = 'dim_user_info' GROUP BY row_key),
  dim_sku AS (
    SELECT row_key, max(val) FILTER (WHERE col = 'spu_id') AS spu_id, max(val) FILTER (WHERE col = 'tm_id') AS tm_id,
           max(val) FILTER (WHERE col = 'category3_id') AS category3_id, max(val) FILTER (WHERE col = 'price') AS price
    FROM dim_state WHERE dim_table = 'dim_sku_info' GROUP BY row_key),
  wide AS (
    SELECT h.header_seq, l.line_seq, h.order_id, l.detail_id, h.order_status, h.province_id, h.user_id,
      h.total_amount, h.activity_reduce_amount, h.coupon_reduce_amount, h.original_total_amount, h.feight_fee,
      h.create_time, h.create_date, h.create_hour, l.sku_id, l.sku_name, l.order_price, l.sku_num,
      l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
      CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee, CAST(NULL AS VARCHAR) AS expire_time,
      CAST(NULL AS VARCHAR) AS operate_time,
      p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
      p.iso_3166_2 AS province_3166_2_code,
      CAST(date_part('year', try_strptime(h.create_date, '%Y-%m-%d')) - date_part('year', try_strptime(u.birthday, '%Y-%m-%d'))
        - CASE WHEN strftime(try_strptime(h.create_date, '%Y-%m-%d'), '%m%d') < strftime(try_strptime(u.birthday, '%Y-%m-%d'), '%m%d')
               THEN 1 ELSE 0 END AS INT) AS user_age,
      u.gender AS user_gender,
      TRY_CAST(s.spu_id AS BIGINT) AS spu_id, TRY_CAST(s.tm_id AS BIGINT) AS tm_id,
      TRY_CAST(s.category3_id AS BIGINT) AS category3_id,
      p.row_key IS NOT NULL AS province_found, u.row_key IS NOT NULL AS user_found, s.row_key IS NOT NULL AS sku_found
    FROM ok_headers h JOIN ok_lines l ON l.line_order_id = h.order_id
      AND l.line_sec BETWEEN h.header_sec - 5 AND h.header_sec + 5
    LEFT JOIN dim_province p ON p.row_key = CAST(h.province_id AS VARCHAR)
    LEFT JOIN dim_user u ON u.row_key = CAST(h.user_id AS VARCHAR)
    LEFT JOIN dim_sku s ON s.row_key = CAST(l.sku_id AS VARCHAR)),
  wide_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY header_seq, line_seq) AS rn FROM wide)
    WHERE rn = 1)
"""


def _orders(body: str) -> str:
    return _with(ORDERS_CTE + body)


CHANGE_REJECTS_SQL = _with("""
SELECT seq, ingest_time, value, reason FROM checked_db WHERE reason IS NOT NULL
""")

CDC_ROUTE_SQL = _with("""
SELECT seq, source_table, operate_type, sink_type, sink_table, list_sort(kept) AS columns FROM routed
""")

UNROUTED_CHANGES_SQL = _with("""
SELECT tbl AS source_table, op_type AS operate_type, count(*) AS changes, min(seq) AS first_seq, max(seq) AS last_seq
FROM changes c WHERE NOT EXISTS (
  SELECT 1 FROM table_process r WHERE r.source_table = c.tbl AND r.operate_type = c.op_type)
GROUP BY 1, 2
""")

DIM_SYNC_SQL = _with("""
SELECT dim_table, row_key, col AS "column", val AS value FROM dim_state
""")

DIM_TABLE_DDL_SQL = """
SELECT sink_table AS dim_table,
  arg_min(CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END, source_table) AS key_column,
  arg_min(CASE WHEN coalesce(sink_columns, '') = '' THEN []::VARCHAR[] ELSE string_split(sink_columns, ',') END,
          source_table) AS column_list,
  arg_min_null(sink_extend, source_table) AS options
FROM table_process WHERE sink_type = 'hbase' AND operate_type = 'insert' GROUP BY sink_table
"""

ROUTE_RULES_LOAD_SQL = """
SELECT *, CASE WHEN coalesce(sink_columns, '') = '' THEN []::VARCHAR[] ELSE string_split(sink_columns, ',') END
          AS column_list,
       CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END AS key_column
FROM table_process
"""

CHANGE_COUNTS_HOURLY_SQL = """
WITH raw_db AS (SELECT seq, value, CASE WHEN json_valid(value) THEN value END AS j FROM base_db)
SELECT to_timestamp((CAST(json_extract(j, '$.ts') AS BIGINT) // 3600) * 3600) AS hour_start,
  json_extract_string(j, '$.table') AS "table", json_extract_string(j, '$.type') AS type, count(*) AS changes,
  count(DISTINCT CASE WHEN json_type(j, '$.xid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.xid') AS BIGINT) END)
    AS transactions
FROM raw_db
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.type') = 'VARCHAR'
  AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
GROUP BY 1, 2, 3
"""

REPLICATION_LAG_HOURLY_SQL = """
WITH raw_db AS (SELECT seq, ingest_time, CASE WHEN json_valid(value) THEN value END AS j FROM base_db),
lagged AS (
  SELECT CAST(json_extract(j, '$.ts') AS BIGINT) AS ts, json_extract_string(j, '$.table') AS tbl,
         epoch_ms(ingest_time) - CAST(json_extract(j, '$.ts') AS BIGINT) * 1000 AS lag
  FROM raw_db
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'))
SELECT to_timestamp((ts // 3600) * 3600) AS hour_start, tbl AS "table", count(*) AS messages,
       max(lag) AS max_lag_ms, avg(lag)::DOUBLE AS avg_lag_ms
FROM lagged GROUP BY 1, 2
"""

DUPLICATE_MESSAGES_SQL = """
WITH msgs AS (
  SELECT 'base_log' AS topic, seq, ingest_time, value FROM base_log WHERE value IS NOT NULL
  UNION ALL SELECT 'base_db', seq, ingest_time, value FROM base_db WHERE value IS NOT NULL),
firsts AS (
  SELECT topic, value, min(seq) AS first_seq, arg_min(ingest_time, seq) AS first_time FROM msgs GROUP BY 1, 2)
SELECT m.topic, m.seq, f.first_seq, (epoch_us(m.ingest_time) - epoch_us(f.first_time)) // 1000 AS delay_ms
FROM msgs m JOIN firsts f USING (topic, value) WHERE m.seq > f.first_seq
"""

DIM_LOOKUP_SQL = _with("""
, probes AS (SELECT seq AS line_seq, json_extract_string(j, '$.data.sku_id') AS sku_id FROM routed
             WHERE sink_table = 'dwd_order_detail' AND list_contains(kept, 'sku_id')
             UNION ALL
             SELECT seq, NULL FROM routed WHERE sink_table = 'dwd_order_detail' AND NOT list_contains(kept, 'sku_id')),
  sku AS (
    SELECT row_key, max(val) FILTER (WHERE col = 'spu_id') AS spu_id, max(val) FILTER (WHERE col = 'tm_id') AS tm_id,
           max(val) FILTER (WHERE col = 'category3_id') AS category3_id, max(val) FILTER (WHERE col = 'price') AS price
    FROM dim_state WHERE dim_table = 'dim_sku_info' GROUP BY row_key)
SELECT line_seq, sku_id, s.row_key IS NOT NULL AS found, s.spu_id, s.tm_id, s.category3_id, s.price
FROM probes p LEFT JOIN sku s ON s.row_key = p.sku_id
""")

DIM_SKU_SNAPSHOT_SQL = _with("""
, sku AS (
    SELECT row_key,
      max(val) FILTER (WHERE col = 'spu_id') AS spu_id, max(val) FILTER (WHERE col = 'tm_id') AS tm_id,
      max(val) FILTER (WHERE col = 'category3_id') AS category3_id, max(val) FILTER (WHERE col = 'price') AS price,
      max(val) FILTER (WHERE col = 'weight') AS weight, max(val) FILTER (WHERE col = 'sku_name') AS sku_name,
      max(val) FILTER (WHERE col = 'sku_desc') AS sku_desc,
      max(val) FILTER (WHERE col = 'sku_default_img') AS sku_default_img,
      max(val) FILTER (WHERE col = 'create_time') AS create_time
    FROM dim_state WHERE dim_table = 'dim_sku_info' GROUP BY row_key)
SELECT TRY_CAST(row_key AS BIGINT) AS sku_id, TRY_CAST(spu_id AS BIGINT) AS spu_id, TRY_CAST(tm_id AS BIGINT) AS tm_id,
  TRY_CAST(category3_id AS BIGINT) AS category3_id, TRY_CAST(price AS DECIMAL(16,2)) AS price,
  TRY_CAST(weight AS DECIMAL(16,2)) AS weight, sku_name, sku_desc, sku_default_img, create_time
FROM sku WHERE regexp_full_match(row_key, '-?[0-9]+')
""")

ORDER_WIDE_SQL = _orders("""
SELECT * EXCLUDE (province_found, user_found, sku_found) FROM wide
""")

ENRICH_MISSES_SQL = _orders("""
, missed AS (
  SELECT 'province' AS dimension, CAST(province_id AS VARCHAR) AS k FROM wide WHERE NOT province_found
  UNION ALL SELECT 'user', CAST(user_id AS VARCHAR) FROM wide WHERE NOT user_found
  UNION ALL SELECT 'sku', CAST(sku_id AS VARCHAR) FROM wide WHERE NOT sku_found)
SELECT dimension, count(*) AS missing_rows, count(DISTINCT k) AS missing_keys FROM missed GROUP BY 1
""")

ORDER_GMV_PROVINCE_DAILY_SQL = _orders("""
SELECT create_date, province_id, max(province_name) AS province_name, count(DISTINCT order_id) AS orders,
       count(*) AS lines, CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26,2)) AS gmv
FROM wide_once GROUP BY 1, 2
""")

SKU_REVENUE_TOP_SQL = _orders("""
, per_sku AS (SELECT create_date, sku_id, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS revenue,
                     sum(sku_num) AS units FROM wide_once WHERE sku_id IS NOT NULL GROUP BY 1, 2),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY revenue DESC NULLS LAST, sku_id) AS rank
             FROM per_sku)
SELECT create_date, CAST(rank AS INT) AS rank, sku_id, revenue, units FROM ranked WHERE rank <= 10
""")

CATEGORY_SALES_DAILY_SQL = _orders("""
SELECT create_date, category3_id, tm_id, count(*) AS lines, sum(sku_num) AS units,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS revenue
FROM wide_once GROUP BY 1, 2, 3
""")

ORDER_WIDE_BACKFILL_SQL = _orders("""
, first_headers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY header_seq) AS rn
                                   FROM ok_headers) WHERE rn = 1)
SELECT l.line_seq, l.line_order_id AS order_id, l.detail_id, h.order_status, h.create_time, h.create_date,
  h.activity_reduce_amount, h.coupon_reduce_amount, h.original_total_amount, h.feight_fee, h.total_amount,
  h.user_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.split_total_amount, CAST(NULL AS BIGINT) AS province_id
FROM ok_lines l LEFT JOIN first_headers h ON h.order_id = l.line_order_id
""")

ORDER_JOIN_MISSES_SQL = _orders("""
, gaps AS (
  SELECT l.line_seq, l.line_order_id, min(abs(l.line_sec - h.header_sec)) AS gap_s, count(h.order_id) AS n
  FROM ok_lines l LEFT JOIN ok_headers h ON h.order_id = l.line_order_id GROUP BY 1, 2)
SELECT line_seq, line_order_id AS order_id, CASE WHEN n = 0 THEN 'no_header' ELSE 'outside_band' END AS reason,
       CASE WHEN n > 0 THEN gap_s END AS gap_s
FROM gaps WHERE n = 0 OR gap_s > 5
""")

ORDER_AMOUNT_CHECK_SQL = _orders("""
, checked AS (
  SELECT header_seq, order_id, total_amount,
    CAST(coalesce(original_total_amount, 0) - coalesce(activity_reduce_amount, 0) - coalesce(coupon_reduce_amount, 0)
         + coalesce(feight_fee, 0) AS DECIMAL(18,2)) AS expected
  FROM ok_headers)
SELECT header_seq, order_id, total_amount, expected, CAST(total_amount - expected AS DECIMAL(18,2)) AS diff
FROM checked WHERE total_amount IS NULL OR total_amount <> expected
""")

USER_ORDER_SUMMARY_SQL = _orders("""
, first_headers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY header_seq) AS rn
                                   FROM ok_headers) WHERE rn = 1)
SELECT h.user_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26,2)) AS total,
  min(create_time) AS first_order_time, max(create_time) AS last_order_time, any_value(u.user_level) AS user_level
FROM first_headers h LEFT JOIN dim_user u ON u.row_key = CAST(h.user_id AS VARCHAR)
WHERE h.user_id IS NOT NULL GROUP BY h.user_id
""")

PAYMENTS_CTE = f"""
, payments AS (
  SELECT seq AS payment_seq, {_kept('id', _int('$.data.id'))} AS payment_id,
    {_kept('order_id', _int('$.data.order_id'))} AS order_id, {_kept('user_id', _int('$.data.user_id'))} AS user_id,
    {_money('total_amount')} AS total_amount, {_valid_time(_text('create_time'))} AS pay_sec
  FROM routed WHERE sink_table = 'dwd_payment_info')
"""

PAYMENT_ORDER_JOIN_SQL = _orders(PAYMENTS_CTE + """
SELECT p.payment_seq, h.header_seq, h.order_id, p.pay_sec - h.header_sec AS delay_s, p.total_amount, h.user_id
FROM payments p JOIN ok_headers h ON p.order_id = h.order_id
  AND p.pay_sec BETWEEN h.header_sec AND h.header_sec + 1800
""")

PAYMENT_USER_ENRICH_SQL = _orders(PAYMENTS_CTE + """
, first_headers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY header_seq) AS rn
                                   FROM headers WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT p.payment_seq, p.payment_id, p.order_id, p.user_id, p.total_amount, u.user_level, u.gender AS user_gender,
       h.province_id
FROM payments p LEFT JOIN dim_user u ON u.row_key = CAST(p.user_id AS VARCHAR)
LEFT JOIN first_headers h ON h.order_id = p.order_id
""")

ORDER_CHANGES_CTE = f"""
, order_changes AS (
  SELECT seq, ts, typ, {_int('$.data.id')} AS order_id,
    coalesce(json_extract_string(j, '$.data.order_status'), json_extract_string(j, '$.data.order_statue')) AS status,
    json_extract_string(j, '$.data.operate_time') AS operate_time,
    CASE WHEN json_type(j, '$.data.create_time') = 'VARCHAR' THEN json_extract_string(j, '$.data.create_time') END
      AS create_time
  FROM changes WHERE tbl = 'order_info' AND typ IN ('insert', 'bootstrap-insert', 'update'))
"""

ORDER_STATUS_LATEST_SQL = _with(ORDER_CHANGES_CTE + """
SELECT order_id, arg_max_null(status, seq) AS order_status, arg_max_null(operate_time, seq) AS operate_time,
       arg_max_null(ts, seq) AS last_ts, count(*) AS changes
FROM order_changes WHERE order_id IS NOT NULL GROUP BY order_id
""")

ORDER_CANCEL_RATE_DAILY_SQL = _with(ORDER_CHANGES_CTE + f"""
, per_order AS (
  SELECT order_id,
    arg_min(create_time, seq) FILTER (WHERE typ IN ('insert', 'bootstrap-insert')
                                      AND {_valid_time('create_time')} IS NOT NULL) AS created,
    bool_or(coalesce(status = '1002', false)) AS paid, arg_max_null(status, seq) AS latest
  FROM order_changes WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT substr(created, 1, 10) AS create_date, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE latest = '1003') AS cancelled,
       count(*) FILTER (WHERE latest = '1003') / count(*)::DOUBLE AS cancel_rate
FROM per_order WHERE created IS NOT NULL GROUP BY 1
""")

CDC_VALID_FILTER_SQL = _with("""
SELECT seq, tbl AS "table", typ AS type FROM changes
""")

CDC_NORMALIZE_TYPE_SQL = _with("""
SELECT seq, typ AS type, op_type FROM changes
""")

CDC_SPLIT_SQL = _with("""
SELECT seq, source_table, operate_type,
  CASE sink_type WHEN 'kafka' THEN 'fact' WHEN 'hbase' THEN 'dimension' ELSE 'none' END AS stream, sink_table
FROM matched
""")

ORDER_INTERVAL_JOIN_SQL = _orders("""
SELECT h.header_seq, l.line_seq, h.order_id, l.detail_id, l.line_sec - h.header_sec AS gap_s
FROM ok_headers h JOIN ok_lines l ON l.line_order_id = h.order_id
  AND l.line_sec BETWEEN h.header_sec - 5 AND h.header_sec + 5
""")

LINE_PRICE_ASOF_SQL = _orders("""
, sku_writes AS (SELECT row_key, seq, ts, col, val FROM dim_writes WHERE dim_table = 'dim_sku_info'),
  priced AS (
    SELECT l.line_seq, any_value(l.sku_id) AS sku_id, any_value(l.line_sec) AS line_sec, count(w.seq) > 0 AS found,
           arg_max_null(w.val, w.seq) FILTER (WHERE w.col = 'price') AS price
    FROM ok_lines l LEFT JOIN sku_writes w ON w.row_key = CAST(l.sku_id AS VARCHAR) AND w.ts <= l.line_sec
    GROUP BY l.line_seq)
SELECT line_seq, sku_id, line_sec, found, price FROM priced
""")

# The newest value of each column since a row's last insert or delete.
TABLE_MIRROR_SQL = _with("""
, keyed AS (SELECT seq, tbl, op_type, data_keys, j, json_extract_string(j, '$.data.id') AS row_key FROM changes
            WHERE op_type IN ('insert', 'update', 'delete') AND (json_type(j, '$.data.id') IN ('BIGINT', 'UBIGINT')
              OR (json_type(j, '$.data.id') = 'VARCHAR' AND json_extract_string(j, '$.data.id') <> ''))),
  renewed AS (SELECT tbl, row_key, max(seq) AS renewed FROM keyed WHERE op_type <> 'update' GROUP BY ALL),
  written AS (SELECT seq, tbl, row_key, j, unnest(data_keys) AS col FROM keyed WHERE op_type <> 'delete'),
  latest AS (SELECT tbl, row_key, col, arg_max_null(json_extract_string(j, '$.data."' || col || '"'), seq) AS val
             FROM written LEFT JOIN renewed USING (tbl, row_key) WHERE renewed IS NULL OR seq >= renewed GROUP BY ALL)
SELECT tbl AS source_table, row_key, map(list(col ORDER BY col), list(val ORDER BY col)) AS attrs FROM latest GROUP BY ALL
""")
