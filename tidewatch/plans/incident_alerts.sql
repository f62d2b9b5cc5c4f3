-- One alert per incident, with the observation of the run that opened it.
WITH h AS (SELECT DISTINCT * FROM check_history WHERE run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
s AS (SELECT database_name, table_name,
             CASE WHEN check_type = 'reconciliation' THEN 'rule:' || rule_id ELSE variable END AS variable,
             check_type, run_ts, max(CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END) AS rk,
             arg_min(observed, (-CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END, observed)) AS obs
      FROM h GROUP BY ALL),
f AS (SELECT *, CASE WHEN check_type = 'reconciliation' THEN rk = 2 ELSE rk >= 1 END AS opener, rk = 0 AS closer FROM s),
g AS (SELECT *, sum(CAST(closer AS INTEGER)) OVER (PARTITION BY database_name, table_name, variable, check_type ORDER BY run_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - CAST(closer AS INTEGER) AS seg FROM f),
o AS (SELECT database_name, table_name, variable, check_type, seg, min(run_ts) FILTER (WHERE opener) AS opened_at,
             arg_min(rk, run_ts) FILTER (WHERE opener) AS orank, arg_min(obs, run_ts) FILTER (WHERE opener) AS observed,
             max(run_ts) FILTER (WHERE closer) AS resolved_at
      FROM g GROUP BY ALL),
inc AS (SELECT sha256(database_name || '|' || table_name || '|' || variable || '|' || check_type || '|' ||
                      strftime(opened_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')) AS incident_id,
               database_name, table_name, variable, check_type, opened_at AT TIME ZONE 'UTC' AS opened_at,
               resolved_at AT TIME ZONE 'UTC' AS resolved_at, CASE WHEN orank = 2 THEN 'critical' ELSE 'warn' END AS severity, observed
        FROM o WHERE opened_at IS NOT NULL)
SELECT sha256('alert|' || incident_id) AS alert_id, incident_id, 'quality_' || check_type AS alert_type, severity,
       opened_at AS fired_at, observed
FROM inc
