-- Latest state of each job beside the enabled schedules that trigger it.
WITH r AS (SELECT DISTINCT ON (execution) * FROM job_runs ORDER BY execution),
b AS (SELECT job_name, quantile_cont(floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000), 0.95) AS p95
      FROM r WHERE create_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 14 DAY AND create_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND completion_time IS NOT NULL GROUP BY job_name),
n AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY create_time DESC, execution DESC) AS rn
      FROM r WHERE create_time <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
j AS (SELECT n.*, b.p95,
             greatest(0, floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(coalesce(start_time, create_time))) / 1000)) AS elapsed
      FROM n LEFT JOIN b USING (job_name) WHERE rn = 1),
s AS (SELECT *, CASE WHEN completion_time IS NOT NULL AND cancelled_count > 0 THEN 'cancelled'
                     WHEN completion_time IS NOT NULL AND failed_count > 0 THEN 'failed'
                     WHEN completion_time IS NOT NULL THEN 'succeeded'
                     WHEN elapsed > greatest(900000, coalesce(3 * p95, 0)) THEN 'stuck' ELSE 'running' END AS job_status FROM j),
js AS (SELECT job_name, job_status,
              CAST(CASE WHEN completion_time IS NOT NULL THEN floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000)
                        ELSE elapsed END AS BIGINT) AS duration_ms,
              (CASE WHEN completion_time IS NOT NULL THEN completion_time ELSE coalesce(start_time, create_time) END) AT TIME ZONE 'UTC' AS last_execution_at
       FROM s),
t AS (SELECT scheduler_name, state,
             CASE WHEN http_uri IS NOT NULL THEN nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '')
                  WHEN pubsub_topic IS NOT NULL THEN regexp_extract(pubsub_topic, '([^/]*)$', 1) END AS target_name
      FROM job_schedules),
sch AS (SELECT target_name AS job_name, list(scheduler_name ORDER BY scheduler_name) AS schedules
        FROM t WHERE state = 'ENABLED' AND target_name IS NOT NULL GROUP BY 1)
SELECT js.job_name, job_status, last_execution_at, duration_ms, coalesce(schedules, []) AS schedules
FROM js LEFT JOIN sch USING (job_name)
