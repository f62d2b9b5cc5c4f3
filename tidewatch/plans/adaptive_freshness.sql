-- The older sync-based freshness verdict of each CDC table.
WITH t AS (
  SELECT 'sales_cdc' AS table_name, _peerdb_synced_at AS ts FROM sales_cdc
  UNION ALL SELECT 'order_cdc', _peerdb_synced_at FROM order_cdc
),
s AS (
  SELECT table_name, max(ts) AS last_write_at, count(*) AS row_count,
         CAST(count(DISTINCT CASE WHEN ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 21 DAY
                                   AND ts < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN CAST(ts AT TIME ZONE 'UTC' AS DATE) END) AS INTEGER) AS active_days
  FROM t GROUP BY table_name
),
c AS (
  SELECT *, CASE WHEN active_days BETWEEN 2 AND 9 THEN 10080 ELSE 1560 END AS cadence_minutes,
         (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_write_at)) / 60e6 AS age_min
  FROM s
)
SELECT table_name, last_write_at AT TIME ZONE 'UTC' AS last_write_at, row_count, active_days, CAST(cadence_minutes AS INTEGER) AS cadence_minutes,
       CASE WHEN last_write_at IS NULL OR year(last_write_at AT TIME ZONE 'UTC') <= 1970 THEN 'dead'
            WHEN age_min <= cadence_minutes THEN 'fresh' WHEN age_min <= 3 * cadence_minutes THEN 'stale' ELSE 'dead' END AS freshness_status,
       TIMESTAMP '2026-07-01 00:00:00' AS checked_at
FROM c
