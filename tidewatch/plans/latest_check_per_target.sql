-- Latest verdict per target and check; ties prefer the worst status, then smallest observed text.
WITH h AS (SELECT DISTINCT * FROM check_history WHERE run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY database_name, table_name, variable, check_type
        ORDER BY run_ts DESC, CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 WHEN 'ok' THEN 0 END DESC,
                 observed COLLATE "C" ASC, rule_id ASC NULLS FIRST) AS rn FROM h)
SELECT database_name, table_name, variable, check_type, run_ts AT TIME ZONE 'UTC' AS run_ts, status, observed, rule_id
FROM r WHERE rn = 1
