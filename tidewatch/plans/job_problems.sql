-- Scheduled jobs whose latest state is failed, missed, cancelled or stuck.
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
              CASE WHEN completion_time IS NOT NULL THEN completion_time ELSE coalesce(start_time, create_time) END AS last_run
       FROM s),
sch AS (SELECT scheduler_name, schedule, coalesce(time_zone, 'UTC') AS tz,
               nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '') AS job_name,
               string_split(trim(regexp_replace(schedule, '\s+', ' ', 'g')), ' ') AS fields
        FROM job_schedules WHERE http_uri IS NOT NULL),
items AS (SELECT scheduler_name, i AS fi, unnest(string_split(fields[i], ',')) AS item
          FROM sch, LATERAL (SELECT unnest(generate_series(1, 5)) AS i) g WHERE len(fields) = 5),
parsed AS (
  SELECT scheduler_name, fi, item,
         [0, 0, 1, 1, 0][fi] AS lo, [59, 23, 31, 12, 7][fi] AS hi,
         regexp_full_match(item, '(\*|[0-9]+|[0-9]+-[0-9]+)(/[0-9]+)?') AS ok_shape,
         regexp_extract(item, '^([^/]*)', 1) AS base, nullif(regexp_extract(item, '/([0-9]+)$', 1), '') AS step_txt
  FROM items),
bounds AS (
  SELECT *, CASE WHEN base = '*' THEN lo ELSE TRY_CAST(regexp_extract(base, '^([0-9]+)', 1) AS INTEGER) END AS a,
            CASE WHEN base = '*' THEN hi WHEN contains(base, '-') THEN TRY_CAST(regexp_extract(base, '-([0-9]+)$', 1) AS INTEGER)
                 WHEN step_txt IS NOT NULL THEN hi ELSE TRY_CAST(regexp_extract(base, '^([0-9]+)', 1) AS INTEGER) END AS b,
            coalesce(TRY_CAST(step_txt AS INTEGER), 1) AS st
  FROM parsed),
vals AS (SELECT scheduler_name, fi, bool_and(ok_shape AND a >= lo AND b <= hi AND a <= b AND st >= 1) AS ok,
                list(DISTINCT v) AS allowed
         FROM (SELECT *, unnest(CASE WHEN ok_shape AND a >= lo AND b <= hi AND a <= b AND st >= 1 THEN generate_series(a, b, st) ELSE [] END) AS v
               FROM bounds) q GROUP BY ALL),
cron AS (SELECT s2.scheduler_name, s2.job_name, s2.tz, s2.fields,
                max(CASE WHEN fi = 1 THEN allowed END) AS mi, max(CASE WHEN fi = 2 THEN allowed END) AS ho,
                max(CASE WHEN fi = 3 THEN allowed END) AS dm, max(CASE WHEN fi = 4 THEN allowed END) AS mo,
                list_transform(max(CASE WHEN fi = 5 THEN allowed END), lambda d: d % 7) AS dw,
                bool_and(ok) AND count(DISTINCT fi) = 5 AS valid
         FROM sch s2 JOIN vals USING (scheduler_name) GROUP BY ALL),
cand AS (
  SELECT c.scheduler_name, c.job_name, js.last_run, c.tz, c.mi, c.ho, c.dm, c.mo, c.dw,
         starts_with(c.fields[3], '*') AS dom_any, starts_with(c.fields[5], '*') AS dow_any
  FROM cron c JOIN js ON js.job_name = c.job_name WHERE c.valid AND js.job_status NOT IN ('running', 'stuck')),
mins AS (
  SELECT cand.*, t FROM cand,
    LATERAL (SELECT unnest(generate_series(date_trunc('minute', last_run) + INTERVAL 1 MINUTE,
                                           date_trunc('minute', last_run) + INTERVAL 400 DAY, INTERVAL 1 MINUTE)) AS t) g),
loc AS (SELECT *, timezone(tz, t) AS lt FROM mins),
hit AS (
  SELECT scheduler_name, min(t) AS next_due FROM loc
  WHERE list_contains(mi, minute(lt)) AND list_contains(ho, hour(lt)) AND list_contains(mo, month(lt))
    AND CASE WHEN dom_any AND dow_any THEN true WHEN dom_any THEN list_contains(dw, dayofweek(lt))
             WHEN dow_any THEN list_contains(dm, day(lt)) ELSE list_contains(dm, day(lt)) OR list_contains(dw, dayofweek(lt)) END
  GROUP BY scheduler_name),
missed AS (SELECT DISTINCT cand.job_name FROM cand JOIN hit USING (scheduler_name)
           WHERE TIMESTAMPTZ '2026-07-01 00:00:00+00' - hit.next_due > INTERVAL 60 MINUTE),
enabled AS (SELECT DISTINCT nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '') AS job_name
            FROM job_schedules WHERE state = 'ENABLED' AND http_uri IS NOT NULL),
st AS (SELECT js.job_name,
              CASE WHEN js.job_name IN (SELECT job_name FROM missed) AND js.job_status IN ('succeeded', 'failed') THEN 'missed' ELSE js.job_status END AS state
       FROM js WHERE js.job_name IN (SELECT job_name FROM enabled WHERE job_name IS NOT NULL))
SELECT job_name, 'job_' || state AS alert_type, CASE WHEN state IN ('failed', 'missed') THEN 'critical' ELSE 'warn' END AS severity, state
FROM st WHERE state IN ('failed', 'missed', 'cancelled', 'stuck')
