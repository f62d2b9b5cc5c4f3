-- Sync and business-data freshness of each CDC table with a three-day floor.
WITH s AS (
  SELECT 'sales_cdc' AS table_name, max(_peerdb_synced_at AT TIME ZONE 'UTC') AS sync_last,
         max(CASE WHEN _peerdb_is_deleted = 0 THEN CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END END) AS data_last
  FROM sales_cdc
  UNION ALL
  SELECT 'order_cdc', max(_peerdb_synced_at AT TIME ZONE 'UTC'), max(CASE WHEN _peerdb_is_deleted = 0 THEN order_ts AT TIME ZONE 'UTC' END)
  FROM order_cdc),
a AS (
  SELECT table_name,
         epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(sync_last) AS sync_us,
         epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(data_last) AS data_us,
         greatest(0.1428 * 7 * 86400e6, 3 * 86400e6) AS lim
  FROM s),
j AS (
  SELECT table_name, sync_us, data_us,
         CASE WHEN sync_us IS NULL THEN 'dead' WHEN sync_us <= lim THEN 'fresh' WHEN sync_us <= 3 * lim THEN 'stale' ELSE 'dead' END AS sync_f,
         data_us IS NULL OR data_us > 365 * 86400e6 AS inactive,
         CASE WHEN data_us <= lim THEN 'fresh' WHEN data_us <= 3 * lim THEN 'stale' ELSE 'dead' END AS data_f
  FROM a)
SELECT table_name, round(sync_us / 3600e6, 1) AS sync_age_hours, sync_f AS sync_status,
       CASE WHEN NOT inactive THEN round(data_us / 3600e6, 1) END AS data_age_hours,
       CASE WHEN inactive THEN 'inactive' ELSE data_f END AS data_status,
       CASE greatest(CASE sync_f WHEN 'fresh' THEN 0 WHEN 'stale' THEN 1 ELSE 2 END,
                     CASE WHEN inactive THEN 0 WHEN data_f = 'fresh' THEN 0 WHEN data_f = 'stale' THEN 1 ELSE 2 END)
            WHEN 0 THEN 'ok' WHEN 1 THEN 'warn' ELSE 'fail' END AS status
FROM j
