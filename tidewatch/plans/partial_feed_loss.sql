-- Rows per segment value and week, as known when the week ended, against the median of the four weeks before the last.
WITH s AS (SELECT platform, region, brand, category, _peerdb_synced_at AT TIME ZONE 'UTC' AS synced,
       CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS event_ts
      FROM sales_cdc WHERE _peerdb_is_deleted = 0),
v AS (SELECT variable, lower(trim(value)) AS value_key, event_ts, synced
      FROM (SELECT event_ts, synced, unnest(['platform', 'region', 'brand', 'category']) AS variable, unnest([platform, region, brand, category]) AS value FROM s)
      WHERE trim(value) <> ''),
w AS (SELECT k, TIMESTAMP '2026-07-01 00:00:00' - k * INTERVAL 7 DAY AS ends FROM range(5) t(k)),
c AS (SELECT variable, value_key, k, count(*) AS n FROM v JOIN w ON event_ts >= ends - INTERVAL 7 DAY AND event_ts < ends AND synced < ends GROUP BY ALL),
g AS (SELECT variable, value_key, w.k, coalesce(n, 0) AS n FROM (SELECT DISTINCT variable, value_key FROM c) CROSS JOIN w LEFT JOIN c USING (variable, value_key, k)),
m AS (SELECT variable, value_key, max(n) FILTER (WHERE k = 0) AS current_rows, median(n) FILTER (WHERE k > 0) AS usual_rows FROM g GROUP BY ALL)
SELECT *, (usual_rows - current_rows) / usual_rows * 100 AS drop_pct,
       CASE WHEN drop_pct >= 30 THEN 'fail' WHEN drop_pct >= 5 THEN 'warn' ELSE 'ok' END AS status
FROM m WHERE usual_rows > 0
