-- Freshness of each known segment value against its cadence with a three-day floor.
WITH a AS (
  SELECT database_name, table_name, variable, value,
         epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_seen) AS age_us,
         greatest(coalesce(expected_cadence_weeks, 0.1428) * 7 * 86400e6, 3 * 86400e6) AS lim
  FROM segment_state
)
SELECT database_name, table_name, variable, value,
       round(age_us / 3600e6, 1) AS age_hours,
       CASE WHEN age_us IS NULL THEN 'dead' WHEN age_us <= lim THEN 'fresh' WHEN age_us <= 3 * lim THEN 'stale' ELSE 'dead' END AS freshness,
       CASE WHEN age_us IS NULL THEN 'fail' WHEN age_us <= lim THEN 'ok' WHEN age_us <= 3 * lim THEN 'warn' ELSE 'fail' END AS status
FROM a
