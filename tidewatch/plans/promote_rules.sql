-- Promotion state of each reconciliation rule after three consecutive passing runs.
WITH h AS (SELECT DISTINCT * FROM check_history WHERE check_type = 'reconciliation' AND run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
r AS (SELECT rule_id, run_ts, max(CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END) AS rk FROM h GROUP BY ALL),
g AS (SELECT *, sum(CASE WHEN rk > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY rule_id ORDER BY run_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM r),
s AS (SELECT *, CASE WHEN rk > 0 THEN 0 ELSE count(*) FILTER (WHERE rk = 0) OVER (PARTITION BY rule_id, grp ORDER BY run_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS streak FROM g),
p AS (SELECT rule_id, count(*) AS runs, arg_max(streak, run_ts) AS last_streak, min(run_ts) FILTER (WHERE streak = 3) AS promoted_at
      FROM s GROUP BY rule_id)
SELECT rule_id, CAST(runs AS INTEGER) AS runs,
       CAST(CASE WHEN promoted_at IS NOT NULL THEN 3 ELSE last_streak END AS INTEGER) AS stable_runs,
       CASE WHEN promoted_at IS NOT NULL THEN 'active' ELSE 'observe' END AS status,
       promoted_at AT TIME ZONE 'UTC' AS promoted_at
FROM p
