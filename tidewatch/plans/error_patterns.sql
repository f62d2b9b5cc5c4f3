-- Recurring error patterns of each service over 30 days.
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
p AS (SELECT e.service_name, e.ts,
             trim(regexp_replace(regexp_replace(lower(headline), '[a-z]*[0-9][a-z0-9]*', '#', 'g'), '[\s\x0b\x1c-\x1f\x85\xa0]+', ' ', 'g')) AS pattern
      FROM h JOIN e USING (log_id)
      WHERE e.ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 720 HOUR AND e.ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT service_name, pattern, count(*) AS entries, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) FILTER (ts > TIMESTAMPTZ '2026-06-30 00:00:00+00') AS last_day, min(ts) > TIMESTAMPTZ '2026-06-30 00:00:00+00' AS is_new
FROM p GROUP BY service_name, pattern
