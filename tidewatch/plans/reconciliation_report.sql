-- Each reconciliation rule with its latest verdict, compared totals and promotion state.
WITH h AS (SELECT DISTINCT * FROM check_history WHERE check_type = 'reconciliation' AND run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
l AS (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY run_ts DESC,
             CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END DESC, observed COLLATE "C") AS rn FROM h),
r AS (SELECT rule_id, run_ts, max(CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END) AS rk FROM h GROUP BY ALL),
g AS (SELECT *, sum(CASE WHEN rk > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY rule_id ORDER BY run_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM r),
s AS (SELECT *, CASE WHEN rk > 0 THEN 0 ELSE count(*) FILTER (WHERE rk = 0) OVER (PARTITION BY rule_id, grp ORDER BY run_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS streak FROM g),
p AS (SELECT rule_id, bool_or(streak = 3) AS promoted FROM s GROUP BY rule_id),
x AS (SELECT l.*, TRY_CAST(observed AS JSON) AS j FROM l WHERE rn = 1)
SELECT x.rule_id, run_ts AT TIME ZONE 'UTC' AS run_ts, status,
       CASE WHEN json_extract(j, '$.error') IS NULL THEN TRY_CAST(json_extract_string(j, '$.a') AS DOUBLE) END AS a,
       CASE WHEN json_extract(j, '$.error') IS NULL THEN TRY_CAST(json_extract_string(j, '$.b') AS DOUBLE) END AS b,
       CASE WHEN json_extract(j, '$.error') IS NULL THEN TRY_CAST(json_extract_string(j, '$.diff_pct') AS DOUBLE) END AS diff_pct,
       CASE WHEN p.promoted THEN 'active' ELSE 'observe' END AS rule_status
FROM x LEFT JOIN p ON p.rule_id IS NOT DISTINCT FROM x.rule_id
