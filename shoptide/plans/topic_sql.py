"""Reference SQL (DuckDB dialect) for the reports on raw topics."""

from shoptide.plans.changes_sql import ROUTED_CHANGES_CTE
from shoptide.plans.logs_sql import VALID_LOGS_CTE

TOPIC_LAG_BY_PARTITION_SQL = "WITH " + VALID_LOGS_CTE + ", " + ROUTED_CHANGES_CTE + """
, timed AS (
    SELECT 'ods_base_log' AS topic, p.topic_partition, b.ingest_time, CAST(l.ts AS HUGEINT) AS ms
    FROM base_log b LEFT JOIN base_log_position p USING (seq) LEFT JOIN logs l USING (seq)
    UNION ALL
    SELECT 'ods_base_db_m', p.topic_partition, c.ingest_time,
      CASE WHEN json_type(c.j) = 'OBJECT' AND json_type(c.j, '$.ts') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(c.j, '$.ts') AS HUGEINT) * 1000 END
    FROM raw_db c LEFT JOIN base_db_position p USING (seq)),
  lags AS (
    SELECT topic, topic_partition, epoch_us(ingest_time) // 1000 AS arrived,
           CASE WHEN ms >= -62135596800000 AND ms < 253402300800000 THEN epoch_us(ingest_time) // 1000 - ms END AS lag FROM timed)
SELECT topic, topic_partition, to_timestamp(arrived // 3600000 * 3600) AS hour_start, count(*) AS messages, count(lag) AS timed,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS median_lag_ms, CAST(max(lag) AS BIGINT) AS max_lag_ms
FROM lags GROUP BY ALL
"""

_RECORDS = """
SELECT '{topic}' AS topic, strftime(make_timestamp(epoch_us(m.ingest_time)), '%Y%m%d') AS day, topic_partition, topic_offset,
       coalesce(octet_length(encode(m.value)), 0) AS bytes
FROM {table} m LEFT JOIN {table}_position USING (seq)"""

TOPIC_ARCHIVE_SQL = f"""
WITH records AS ({_RECORDS.format(topic='ods_base_log', table='base_log')} UNION ALL {_RECORDS.format(topic='ods_base_db_m', table='base_db')})
SELECT topic, day, topic_partition, count(*) AS records, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       CAST(max(topic_offset) - min(topic_offset) + 1 - count(DISTINCT topic_offset) AS DECIMAL(20, 0)) AS missing_offsets,
       CAST(sum(bytes) AS BIGINT) AS value_bytes
FROM records GROUP BY ALL
"""
