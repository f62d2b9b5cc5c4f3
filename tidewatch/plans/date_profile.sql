-- Range, future count and recent active days of each time column on live rows.
WITH c AS (
  SELECT 'sales_cdc' AS table_name, 'sales_date' AS column_name, CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS ts FROM sales_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'sales_cdc', '_peerdb_synced_at', _peerdb_synced_at AT TIME ZONE 'UTC' FROM sales_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'order_cdc', 'order_ts', order_ts AT TIME ZONE 'UTC' FROM order_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'order_cdc', '_peerdb_synced_at', _peerdb_synced_at AT TIME ZONE 'UTC' FROM order_cdc WHERE _peerdb_is_deleted = 0)
SELECT table_name, column_name, min(ts) AS min_ts, max(ts) AS max_ts, count(ts) AS non_null,
       count(*) FILTER (WHERE ts > TIMESTAMP '2026-07-02 00:00:00') AS future,
       CAST(count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS INTEGER) AS recent_days
FROM c GROUP BY ALL
