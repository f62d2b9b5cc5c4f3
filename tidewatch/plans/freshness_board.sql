-- Both freshness verdicts per CDC table with a data badge that includes the sales segments; mismatches first.
WITH l AS (SELECT *, CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS ets FROM sales_cdc WHERE _peerdb_is_deleted = 0),
seen AS (
  SELECT variable, value_key, max(ets) AS last_seen FROM (
    SELECT 'platform' AS variable, lower(trim(platform)) AS value_key, ets FROM l
    UNION ALL SELECT 'brand', lower(trim(brand)), ets FROM l
    UNION ALL SELECT 'region', lower(trim(region)), ets FROM l
    UNION ALL SELECT 'category', lower(trim(category)), ets FROM l) u
  WHERE value_key IS NOT NULL GROUP BY ALL),
st AS (
  SELECT variable, lower(trim(value)) AS value_key, last_seen AS sls, lifecycle, expected_cadence_weeks AS c
  FROM segment_state WHERE table_name = 'sales_cdc' AND variable IN ('platform', 'brand', 'region', 'category')),
tol AS (
  SELECT variable, value_key, bool_or(lifecycle = 'active') AS active,
         (array_agg(c ORDER BY sls DESC, c DESC NULLS LAST))[1] AS tol
  FROM st GROUP BY ALL),
keys AS (
  SELECT coalesce(s.variable, t.variable) AS variable, coalesce(s.value_key, t.value_key) AS value_key, s.last_seen, t.tol
  FROM seen s FULL OUTER JOIN tol t ON s.variable = t.variable AND s.value_key = t.value_key
  WHERE s.last_seen IS NOT NULL OR coalesce(t.active, false)),
b AS (
  SELECT *, round((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_seen)) / 3600e6, 1) AS age_hours,
         greatest(coalesce(tol, 0.1428) * 7 * 24, 72.0) AS lim,
         last_seen IS NULL OR epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_seen) > 365 * 86400e6 AS inactive
  FROM keys),
c AS (
  SELECT *, CASE WHEN inactive THEN 'inactive' WHEN age_hours <= lim THEN 'fresh' WHEN age_hours <= 3 * lim THEN 'stale' ELSE 'dead' END AS base,
         CASE WHEN NOT inactive THEN CAST(last_seen AS DATE) END AS day
  FROM b),
p AS (
  SELECT c1.variable, c1.value_key, count(c2.value_key) AS peers
  FROM c c1 LEFT JOIN c c2 ON c1.variable = c2.variable AND c1.day IS NOT NULL AND c2.day IS NOT NULL AND abs(c2.day - c1.day) <= 1
  GROUP BY ALL),
v AS (
  SELECT c.*, coalesce(base IN ('stale', 'dead') AND age_hours <= 45 * 24 AND peers >= 3, false) AS in_batch
  FROM c JOIN p USING (variable, value_key)),
judged AS (
  SELECT variable, value_key, last_seen, age_hours, CASE WHEN in_batch THEN 'in_batch' ELSE base END AS verdict, in_batch,
         NOT bool_or(in_batch OR base = 'fresh') OVER (PARTITION BY variable) AS stopped
  FROM v),
sf AS (
  SELECT variable,
         CASE WHEN count(*) FILTER (WHERE verdict <> 'inactive') = 0 OR bool_or(stopped) OR count(*) FILTER (WHERE verdict IN ('stale', 'dead')) = 0 THEN 0
              WHEN (count(*) FILTER (WHERE verdict = 'dead') > 0
                    AND count(*) FILTER (WHERE verdict IN ('stale', 'dead')) * 100.0 / count(*) FILTER (WHERE verdict <> 'inactive') >= 20)
                   OR count(*) FILTER (WHERE verdict IN ('stale', 'dead')) * 100.0 / count(*) FILTER (WHERE verdict <> 'inactive') >= 50 THEN 2
              ELSE 1 END AS rk
  FROM judged WHERE variable IN ('platform', 'brand', 'region') GROUP BY variable),
seg AS (SELECT 'sales_cdc' AS table_name, max(rk) AS seg_rank, list(variable ORDER BY variable) AS segments FROM sf),
tf_s AS (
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
tf AS (
  SELECT table_name,
         CASE WHEN sync_us IS NULL THEN 2 WHEN sync_us <= lim THEN 0 WHEN sync_us <= 3 * lim THEN 1 ELSE 2 END AS sync_rank,
         CASE WHEN data_us IS NULL OR data_us > 365 * 86400e6 THEN 0 WHEN data_us <= lim THEN 0 WHEN data_us <= 3 * lim THEN 1 ELSE 2 END AS data_rank
  FROM (SELECT table_name, epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(sync_last) AS sync_us,
               epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(data_last) AS data_us, greatest(0.1428 * 7 * 86400e6, 3 * 86400e6) AS lim
        FROM tf_s) z),
ad_t AS (SELECT 'sales_cdc' AS table_name, _peerdb_synced_at AS ts FROM sales_cdc UNION ALL SELECT 'order_cdc', _peerdb_synced_at FROM order_cdc),
ad AS (
  SELECT table_name,
         CASE WHEN last_write_at IS NULL OR year(last_write_at AT TIME ZONE 'UTC') <= 1970 THEN 2
              WHEN age_min <= cad THEN 0 WHEN age_min <= 3 * cad THEN 1 ELSE 2 END AS ad_rank
  FROM (SELECT table_name, max(ts) AS last_write_at,
               CASE WHEN count(DISTINCT CASE WHEN ts >= TIMESTAMPTZ '2026-06-10 00:00:00+00' AND ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'
                                             THEN CAST(ts AT TIME ZONE 'UTC' AS DATE) END) BETWEEN 2 AND 9 THEN 10080 ELSE 1560 END AS cad,
               (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(ts))) / 60e6 AS age_min
        FROM ad_t GROUP BY table_name) y),
rows_ AS (
  SELECT tf.table_name, greatest(sync_rank, data_rank) AS q_rank, ad_rank, greatest(data_rank, coalesce(seg_rank, 0)) AS badge_rank,
         coalesce(segments, []) AS segments
  FROM tf JOIN ad USING (table_name) LEFT JOIN seg USING (table_name)),
named AS (
  SELECT table_name, ['ok', 'warn', 'fail'][q_rank + 1] AS quality_status, ['ok', 'warn', 'fail'][ad_rank + 1] AS adaptive_status,
         ['ok', 'warn', 'fail'][badge_rank + 1] AS data_badge, segments, q_rank <> ad_rank AS mismatch
  FROM rows_)
SELECT CAST(row_number() OVER (ORDER BY mismatch DESC, table_name) AS INTEGER) AS rank, table_name, quality_status, adaptive_status,
       data_badge, segments, mismatch
FROM named
