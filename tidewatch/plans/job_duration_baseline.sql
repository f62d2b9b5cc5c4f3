-- Two-week interpolated p95 of finished run durations per job.
WITH r AS (SELECT DISTINCT ON (execution) * FROM job_runs ORDER BY execution),
f AS (SELECT job_name, floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000) AS ms FROM r
      WHERE create_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 14 DAY AND create_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND completion_time IS NOT NULL)
SELECT job_name, CAST(count(*) AS INTEGER) AS runs, quantile_cont(ms, 0.95) AS p95_ms FROM f GROUP BY job_name
