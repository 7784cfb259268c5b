"""Reference SQL (DuckDB dialect) for the behaviour-log reports.

Each constant states, over the raw ``base_log`` table, what one report
returns.  Tests run them in DuckDB and compare with the Spark plans; they are
written independently of the Spark code, as plain window and group queries.
"""

# Valid logs: an object with object `common`, non-empty text `common.mid` and an integer `ts`.
VALID_LOGS_CTE = """
raw_log AS (
  SELECT seq, ingest_time, value, CASE WHEN json_valid(value) THEN value END AS j FROM base_log),
checked_log AS (
  SELECT seq, ingest_time, value, j,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.common'), '') <> 'OBJECT' THEN 'no_common'
      WHEN coalesce(json_type(j, '$.common.mid'), '') <> 'VARCHAR'
           OR json_extract_string(j, '$.common.mid') = '' THEN 'no_mid'
      WHEN coalesce(json_type(j, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts'
    END AS reason
  FROM raw_log),
logs AS (
  SELECT seq, ingest_time, j,
    json_extract_string(j, '$.common.mid') AS mid,
    CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
    json_extract_string(j, '$.common.is_new') AS is_new,
    coalesce(json_type(j, '$.common.is_new') = 'VARCHAR'
             AND json_extract_string(j, '$.common.is_new') = '1', false) AS claim,
    coalesce(json_type(j, '$.start') = 'OBJECT' AND len(json_keys(j, '$.start')) > 0, false) AS is_start,
    json_extract_string(j, '$.page.page_id') AS page_id,
    (json_type(j, '$.page.last_page_id') IS NULL OR json_type(j, '$.page.last_page_id') = 'NULL'
     OR (json_type(j, '$.page.last_page_id') = 'VARCHAR'
         AND json_extract_string(j, '$.page.last_page_id') = '')) AS is_entry,
    strftime(epoch_ms(CAST(json_extract(j, '$.ts') AS BIGINT)), '%Y%m%d') AS day
  FROM checked_log WHERE reason IS NULL),
claims AS (
  SELECT mid, min(ts // 86400000) AS claim_day FROM logs WHERE claim GROUP BY mid),
repaired AS (
  SELECT l.*, l.is_new AS is_new_sent,
    CASE WHEN l.claim AND l.ts // 86400000 <> c.claim_day THEN '0' ELSE l.is_new END AS is_new_fixed
  FROM logs l LEFT JOIN claims c USING (mid)),
pages AS (SELECT * FROM repaired WHERE NOT is_start),
displays AS (
  SELECT seq, mid, ts, day, page_id, unnest(json_extract(j, '$.displays[*]')) AS el,
         unnest(range(1, len(json_extract(j, '$.displays[*]')) + 1)) AS display_index
  FROM pages WHERE json_type(j, '$.displays') = 'ARRAY')
"""


def _with(body: str) -> str:
    return "WITH " + VALID_LOGS_CTE + body


LOG_REJECTS_SQL = """
WITH raw_log AS (
  SELECT seq, ingest_time, value, CASE WHEN json_valid(value) THEN value END AS j FROM base_log)
SELECT seq, ingest_time, value,
  CASE
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN coalesce(json_type(j, '$.common'), '') <> 'OBJECT' THEN 'no_common'
    WHEN coalesce(json_type(j, '$.common.mid'), '') <> 'VARCHAR'
         OR json_extract_string(j, '$.common.mid') = '' THEN 'no_mid'
    WHEN coalesce(json_type(j, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts'
  END AS reason
FROM raw_log
WHERE reason IS NOT NULL
"""

LOG_SPLIT_SQL = _with("""
SELECT CASE WHEN is_start THEN 'start' ELSE 'page' END AS kind, seq, CAST(NULL AS INT) AS display_index,
       mid, ts, is_new_fixed AS is_new, page_id
FROM repaired
UNION ALL
SELECT 'display', seq, CAST(display_index AS INT), NULL, NULL, NULL, page_id FROM displays
""")

START_ENTRY_STATS_SQL = _with("""
SELECT day, json_extract_string(j, '$.start.entry') AS entry, count(*) AS starts,
       count(DISTINCT mid) AS devices,
       avg(CASE WHEN json_type(j, '$.start.loading_time') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.start.loading_time') AS BIGINT) END)::DOUBLE AS avg_loading_ms
FROM logs WHERE is_start GROUP BY ALL
""")

HEAVY_DEVICE_DAYS_SQL = _with("""
, per_day AS (SELECT day, count(*) AS day_logs FROM logs GROUP BY day)
SELECT mid, day, count(*) AS logs, count(*) FILTER (WHERE NOT is_start) AS pages,
       count(DISTINCT page_id) AS distinct_pages, count(*) / any_value(day_logs)::DOUBLE AS share
FROM logs JOIN per_day USING (day)
GROUP BY mid, day
HAVING count(*) >= 0.01 * any_value(day_logs)
""")

ITEM_DISPLAY_CTR_SQL = _with("""
, imp AS (SELECT json_extract_string(el, '$.item') AS item, count(*) AS impressions FROM displays
          WHERE json_extract_string(el, '$.item_type') = 'sku_id'
            AND json_type(el, '$.item_type') = 'VARCHAR' GROUP BY 1),
  vw AS (SELECT json_extract_string(j, '$.page.item') AS item, count(*) AS views FROM pages
         WHERE page_id = 'good_detail' AND json_type(j, '$.page.item_type') = 'VARCHAR'
           AND json_extract_string(j, '$.page.item_type') = 'sku_id' GROUP BY 1)
SELECT coalesce(imp.item, vw.item) AS item, coalesce(impressions, 0) AS impressions,
       coalesce(views, 0) AS views,
       CASE WHEN coalesce(impressions, 0) > 0 THEN coalesce(views, 0) / impressions::DOUBLE END AS ctr
FROM imp FULL OUTER JOIN vw ON imp.item IS NOT DISTINCT FROM vw.item
""")

DEVICE_PROFILE_SQL = _with("""
SELECT mid,
  arg_max_null(json_extract_string(j, '$.common.brand'), (ts, seq)) AS brand,
  arg_max_null(json_extract_string(j, '$.common.model'), (ts, seq)) AS model,
  arg_max_null(json_extract_string(j, '$.common.os'), (ts, seq)) AS os,
  arg_max_null(json_extract_string(j, '$.common.app_version'), (ts, seq)) AS app_version,
  arg_max_null(json_extract_string(j, '$.common.channel'), (ts, seq)) AS channel,
  arg_max_null(json_extract_string(j, '$.common.area'), (ts, seq)) AS area,
  min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS logs
FROM logs GROUP BY mid
""")

UID_DEVICE_LINKS_SQL = _with("""
SELECT json_extract_string(j, '$.common.uid') AS uid, mid, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS logs
FROM logs
WHERE json_type(j, '$.common.uid') = 'VARCHAR' AND json_extract_string(j, '$.common.uid') <> ''
GROUP BY ALL
""")

APP_VERSION_ADOPTION_DAILY_SQL = _with("""
, per_day AS (SELECT day, count(DISTINCT mid) AS day_devices FROM logs GROUP BY day)
SELECT day, json_extract_string(j, '$.common.app_version') AS app_version, count(DISTINCT mid) AS devices,
       count(DISTINCT mid) / any_value(day_devices)::DOUBLE AS share
FROM logs JOIN per_day USING (day) GROUP BY 1, 2
""")

HOURLY_ACTIVE_DEVICES_SQL = _with("""
SELECT to_timestamp((ts // 3600000) * 3600) AS hour_start, count(DISTINCT mid) AS devices, count(*) AS logs
FROM logs GROUP BY 1
""")

PAGE_VIEW_DAILY_SQL = _with("""
SELECT day, page_id, count(*) AS views, count(DISTINCT mid) AS devices,
  coalesce(sum(CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END), 0)::BIGINT AS dur_sum
FROM pages GROUP BY 1, 2
""")

DISPLAY_ITEM_COUNTS_SQL = _with("""
SELECT page_id, json_extract_string(el, '$.item_type') AS item_type, json_extract_string(el, '$.item') AS item,
       count(*) AS impressions, count(DISTINCT seq) AS pages
FROM displays GROUP BY 1, 2, 3
""")

NEW_VISITOR_DAILY_SQL = _with("""
SELECT day, count(DISTINCT mid) FILTER (WHERE is_new_fixed = '1') AS new_devices,
       count(*) FILTER (WHERE claim) AS claims,
       count(*) FILTER (WHERE claim AND is_new_fixed = '0') AS resets
FROM repaired GROUP BY day HAVING count(*) FILTER (WHERE claim) > 0
""")

DEVICE_RETENTION_SQL = _with("""
, cohort AS (SELECT mid, min(ts // 86400000) AS cday FROM logs WHERE claim GROUP BY mid),
  active AS (SELECT DISTINCT mid, ts // 86400000 AS aday FROM logs)
SELECT CAST(to_timestamp(cday * 86400) AS DATE) AS cohort_day, count(DISTINCT c.mid) AS cohort,
  count(DISTINCT a.mid) FILTER (WHERE aday = cday + 1) AS d1,
  count(DISTINCT a.mid) FILTER (WHERE aday = cday + 3) AS d3,
  count(DISTINCT a.mid) FILTER (WHERE aday = cday + 6) AS d6
FROM cohort c LEFT JOIN active a ON a.mid = c.mid
GROUP BY 1
""")

PAGE_TRANSITIONS_SQL = _with("""
, moves AS (
  SELECT json_extract_string(j, '$.page.last_page_id') AS from_page, page_id AS to_page, mid FROM pages
  WHERE json_type(j, '$.page.last_page_id') = 'VARCHAR' AND json_extract_string(j, '$.page.last_page_id') <> '')
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT mid) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page)::DOUBLE AS share
FROM moves GROUP BY 1, 2
""")

ACTION_DAILY_COUNTS_SQL = _with("""
, acts AS (
  SELECT mid, ts, unnest(json_extract(j, '$.actions[*]')) AS a FROM pages WHERE json_type(j, '$.actions') = 'ARRAY')
SELECT strftime(epoch_ms(CASE WHEN json_type(a, '$.ts') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(json_extract(a, '$.ts') AS BIGINT) ELSE ts END), '%Y%m%d') AS day,
       json_extract_string(a, '$.action_id') AS action_id, json_extract_string(a, '$.item') AS item,
       count(*) AS actions, count(DISTINCT mid) AS devices
FROM acts GROUP BY 1, 2, 3
""")

ERROR_LOG_SUMMARY_SQL = _with("""
SELECT day,
  CASE WHEN json_type(j, '$.err.error_code') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.err.error_code') AS BIGINT) END AS error_code,
  json_extract_string(j, '$.common.app_version') AS app_version,
  count(*) AS errors, count(DISTINCT mid) AS devices,
  CAST(max(CASE WHEN json_type(j, '$.err.msg') = 'VARCHAR' THEN length(json_extract_string(j, '$.err.msg')) END) AS INT)
    AS max_msg_len
FROM logs WHERE json_type(j, '$.err') = 'OBJECT' GROUP BY 1, 2, 3
""")

LATE_LOG_ROWS_SQL = _with("""
, wm AS (SELECT seq, mid, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
         AS watermark FROM logs)
SELECT seq, mid, ts, watermark, watermark - ts AS lateness_ms FROM wm WHERE ts < watermark
""")

BOUNCES_CTE = """
, nxt AS (SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS next_ts FROM pages),
  bounce AS (SELECT * FROM nxt WHERE is_entry AND (next_ts IS NULL OR next_ts - ts >= 10000))
"""

BOUNCE_SQL = _with(BOUNCES_CTE + "SELECT seq, mid, ts, page_id, next_ts FROM bounce")

UNIQUE_VISIT_SQL = _with("""
SELECT mid, day, arg_min_null(ts, seq) AS ts, min(seq) AS seq, arg_min_null(page_id, seq) AS page_id,
       arg_min_null(is_new_fixed, seq) AS is_new
FROM pages WHERE is_entry GROUP BY mid, day
""")

DAILY_BOUNCE_RATE_SQL = _with(BOUNCES_CTE + """
SELECT day, count(*) AS entries, count(*) FILTER (WHERE seq IN (SELECT seq FROM bounce)) AS bounces,
       count(*) FILTER (WHERE seq IN (SELECT seq FROM bounce)) / count(*)::DOUBLE AS rate
FROM pages WHERE is_entry GROUP BY day
""")

ENTRY_PAGE_MIX_DAILY_SQL = _with(BOUNCES_CTE + """
SELECT day, page_id, count(*) AS entries, count(DISTINCT mid) AS devices,
       count(*) FILTER (WHERE seq IN (SELECT seq FROM bounce)) AS bounces
FROM pages WHERE is_entry GROUP BY day, page_id
""")

DAILY_UV_COUNT_SQL = _with("""
, uv AS (SELECT mid, day, arg_min_null(is_new_fixed, seq) AS is_new FROM pages WHERE is_entry GROUP BY mid, day)
SELECT day, count(DISTINCT mid) AS uv, count(*) FILTER (WHERE is_new = '1') AS new_uv FROM uv GROUP BY day
""")

PAGE_SESSIONS_SQL = _with("""
, marked AS (
  SELECT *, sum(CASE WHEN is_entry THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM pages)
SELECT mid, arg_min_null(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages,
       arg_min_null(page_id, (ts, seq)) AS entry_page, arg_max_null(page_id, (ts, seq)) AS exit_page
FROM marked WHERE visit_no > 0 GROUP BY mid, visit_no
""")

CONVERSION_FUNNEL_DAILY_SQL = _with("""
, f AS (SELECT mid, day, ts, seq, page_id FROM pages WHERE page_id IN ('good_detail', 'cart', 'trade', 'payment')),
  s1 AS (SELECT mid, day, min((ts, seq)) AS at FROM f WHERE page_id = 'good_detail' GROUP BY 1, 2),
  s2 AS (SELECT f.mid, f.day, min((f.ts, f.seq)) AS at FROM f JOIN s1 USING (mid, day)
         WHERE f.page_id = 'cart' AND (f.ts, f.seq) > s1.at GROUP BY 1, 2),
  s3 AS (SELECT f.mid, f.day, min((f.ts, f.seq)) AS at FROM f JOIN s2 USING (mid, day)
         WHERE f.page_id = 'trade' AND (f.ts, f.seq) > s2.at GROUP BY 1, 2),
  s4 AS (SELECT f.mid, f.day, min((f.ts, f.seq)) AS at FROM f JOIN s3 USING (mid, day)
         WHERE f.page_id = 'payment' AND (f.ts, f.seq) > s3.at GROUP BY 1, 2)
SELECT s1.day, count(*) AS detail, count(s2.mid) AS cart, count(s3.mid) AS trade, count(s4.mid) AS payment
FROM s1 LEFT JOIN s2 USING (mid, day) LEFT JOIN s3 USING (mid, day) LEFT JOIN s4 USING (mid, day)
GROUP BY s1.day
""")

VISITOR_STATS_WINDOW_SQL = _with(BOUNCES_CTE + """
, uvs AS (SELECT min(seq) AS seq FROM pages WHERE is_entry GROUP BY mid, day)
SELECT to_timestamp((ts // 3600000) * 3600) AS win_start,
  json_extract_string(j, '$.common.channel') AS channel, json_extract_string(j, '$.common.area') AS area,
  json_extract_string(j, '$.common.app_version') AS app_version, is_new_fixed AS is_new,
  count(*) AS pv,
  count(*) FILTER (WHERE seq IN (SELECT seq FROM uvs)) AS uv,
  count(*) FILTER (WHERE is_entry) AS sv,
  count(*) FILTER (WHERE seq IN (SELECT seq FROM bounce)) AS uj,
  coalesce(sum(CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END), 0)::BIGINT AS dur_sum
FROM pages GROUP BY 1, 2, 3, 4, 5
""")

APPROX_DEVICE_COUNT_DAILY_SQL = _with("""
SELECT day, count(DISTINCT mid) AS devices FROM logs GROUP BY day
""")

LOG_SPLIT_START_SQL = _with("""
SELECT seq, mid, ts, is_new_fixed AS is_new FROM repaired WHERE is_start
""")

LOG_SPLIT_PAGE_SQL = _with("""
SELECT seq, mid, ts, is_new_fixed AS is_new, page_id FROM pages
""")

LOG_EXPLODE_DISPLAYS_SQL = _with("""
SELECT seq, CAST(display_index AS INT) AS display_index, page_id FROM displays
""")

ENTRY_PAGE_FILTER_SQL = _with("""
SELECT seq, mid, ts, page_id FROM pages WHERE is_entry
""")

NEW_VISITOR_REPAIR_SQL = _with("""
SELECT seq, mid, ts, is_new_sent, is_new_fixed AS is_new FROM repaired
""")
