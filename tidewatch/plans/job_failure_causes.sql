-- The newest error headline that each failed job run logged, and its place in the job's row of failures.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id),
x AS (SELECT log_id, substring(coalesce(
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.message'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.msg'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.status.message'), '') END,
         payload, ''), 1, 4000) AS line FROM e
      WHERE coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AND http_request IS NULL),
l AS (SELECT log_id,
             list_filter(list_transform(string_split_regex(line, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]'),
                                        lambda s: regexp_replace(s, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')),
                         lambda s: length(s) > 0) AS lines
      FROM x),
h AS (SELECT log_id,
             coalesce(
               list_filter(lines, lambda s: length(s) > 20 AND regexp_matches(s, '(?i)(can''t|cannot|unable|refused|denied|timed out|failed|unreachable)'))[1],
               list_filter(lines, lambda s: length(s) > 20 AND regexp_matches(s, '(?i)(can''t|cannot|unable|failed|refused|denied|timed out|timeout|exception|error|invalid)'))[1],
               lines[-1], '') AS headline
      FROM l),
r AS (SELECT DISTINCT ON (execution) *, failed_count > 0 OR cancelled_count > 0 AS failed FROM job_runs
      WHERE completion_time <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY execution),
c AS (SELECT r.execution, arg_max(h.headline, (e.ts, e.log_id)) AS cause
      FROM r JOIN e ON e.kind = 'run_job' AND e.service_name = r.job_name AND e.ts BETWEEN coalesce(r.start_time, r.create_time) AND r.completion_time
      JOIN h ON h.log_id = e.log_id WHERE r.failed AND h.headline <> '' GROUP BY ALL)
SELECT r.execution, r.job_name, r.completion_time AT TIME ZONE 'UTC' AS failed_at, c.cause,
       (SELECT count(*) FROM r x WHERE x.job_name = r.job_name AND x.failed AND (x.completion_time, x.execution) <= (r.completion_time, r.execution)
        AND NOT EXISTS (SELECT 1 FROM r s WHERE s.job_name = r.job_name AND NOT s.failed AND (s.completion_time, s.execution) > (x.completion_time, x.execution)
                        AND (s.completion_time, s.execution) < (r.completion_time, r.execution))) AS failures_in_a_row
FROM r LEFT JOIN c USING (execution) WHERE r.failed
