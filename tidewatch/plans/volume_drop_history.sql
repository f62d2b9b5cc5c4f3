-- Latest recorded row count per table against the one before it.
WITH h AS (SELECT DISTINCT * FROM check_history
           WHERE check_type = 'volume' AND run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
             AND regexp_full_match(json_extract_string(observed, '$.row_count'), '-?[0-9]+')),
v AS (SELECT database_name, table_name, run_ts, CAST(json_extract_string(observed, '$.row_count') AS BIGINT) AS rc FROM h),
r AS (SELECT *, row_number() OVER (PARTITION BY database_name, table_name ORDER BY run_ts DESC, rc DESC) AS rn FROM v),
p AS (SELECT database_name, table_name, max(rc) FILTER (WHERE rn = 1) AS current, max(rc) FILTER (WHERE rn = 2) AS previous
      FROM r GROUP BY ALL)
SELECT database_name, table_name, previous, current,
       CASE WHEN previous > 0 AND current <= previous THEN (previous - current) * 100.0 / previous END AS drop_pct,
       CASE WHEN previous > 0 AND current <= previous AND (previous - current) * 100.0 / previous >= 30 THEN 'fail'
            WHEN previous > 0 AND current <= previous AND (previous - current) * 100.0 / previous >= 5 THEN 'warn' ELSE 'ok' END AS status
FROM p
