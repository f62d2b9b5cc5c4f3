-- Each job's runs of the last two days, newest first, at most 200.
WITH r AS (SELECT DISTINCT ON (execution) * FROM job_runs ORDER BY execution),
w AS (SELECT * FROM r WHERE create_time > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 2 DAY AND create_time <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
k AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY create_time DESC, execution DESC) AS rank FROM w)
SELECT job_name, CAST(rank AS INTEGER) AS rank, execution, create_time AT TIME ZONE 'UTC' AS create_time,
       CASE WHEN completion_time IS NULL THEN 'running' WHEN failed_count > 0 OR cancelled_count > 0 THEN 'failed' ELSE 'succeeded' END AS state,
       CASE WHEN completion_time IS NOT NULL THEN CAST(floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000) AS BIGINT) END AS duration_ms
FROM k WHERE rank <= 200
