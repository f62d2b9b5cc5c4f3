-- Recency verdict of every folded sales segment value, tolerating shared batches.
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
  FROM v)
SELECT * FROM judged
