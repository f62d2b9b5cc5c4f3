-- A reason for each of the five newest non-timeout server errors per endpoint of the last day.
WITH e AS (
  SELECT log_id, ts AT TIME ZONE 'UTC' AS ts, service_name, kind, execution, trace, payload, coalesce(severity, 'DEFAULT') AS severity,
         coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
         http_request IS NOT NULL AS is_request, http_request.status AS status,
         CASE WHEN http_request IS NOT NULL THEN coalesce(CASE WHEN regexp_full_match(regexp_replace(trim(coalesce(http_request.latency, '')), 's+$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(regexp_replace(trim(coalesce(http_request.latency, '')), 's+$', '') AS DOUBLE) END, 0.0) END AS latency_s,
         CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE s END), '/') END AS endpoint, substring(CASE WHEN http_request IS NOT NULL THEN
           regexp_replace(coalesce(http_request.method, '') || ' ' || coalesce(http_request.url, '') || ' → ' ||
                          coalesce(CAST(http_request.status AS VARCHAR), '') || ' (' || coalesce(http_request.latency, '') || ') ' || coalesce(
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.message'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.msg'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.status.message'), '') END,
         payload, ''),
                          '^\s+|\s+$', '', 'g')
         ELSE coalesce(
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.message'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.msg'), '') END,
         CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.status.message'), '') END,
         payload, '') END, 1, 4000) AS line
  FROM (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id) d
  WHERE ts > TIMESTAMPTZ '2026-06-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
fl AS (SELECT *, row_number() OVER (PARTITION BY service_name, endpoint ORDER BY ts DESC, log_id DESC) AS rk FROM e
       WHERE is_request AND status >= 500
         AND NOT (status = 504 OR contains(lower(coalesce(payload, '')), 'maximum request timeout') OR latency_s >= 295)),
f5 AS (SELECT *, regexp_replace(coalesce(
               CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.message'), '') END,
               CASE WHEN json_valid(payload) THEN nullif(json_extract_string(payload, '$.msg'), '') END,
               payload, ''), '^\s+|\s+$', '', 'g') AS note FROM fl WHERE rk <= 5),
te AS (SELECT service_name, trace, arg_max(line, (ts, log_id)) AS tline FROM e
       WHERE NOT is_request AND is_error AND trace IS NOT NULL GROUP BY ALL),
near AS (SELECT r.log_id AS r_id, a.ts, a.log_id, a.line,
                row_number() OVER (PARTITION BY r.log_id ORDER BY a.ts, a.log_id) AS n
         FROM f5 r JOIN e a ON a.service_name = r.service_name AND NOT a.is_request
          AND a.ts >= r.ts AND a.ts <= r.ts + to_microseconds(CAST((r.latency_s + 1) * 1000000 AS BIGINT))),
nt AS (SELECT r_id, string_agg(line, chr(10) ORDER BY n) AS joined,
              bool_or(regexp_matches(line, '(?i)(can''t|cannot|unable|failed|refused|denied|timed out|timeout|exception|error|invalid)')) AS any_error
       FROM near WHERE n <= 30 GROUP BY r_id),
hl AS (SELECT r_id, any_error,
              list_filter(list_transform(string_split_regex(joined, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]'),
                                         lambda s: regexp_replace(s, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g')),
                          lambda s: length(s) > 0) AS lines FROM nt),
hd AS (SELECT r_id, any_error,
              coalesce(
                list_filter(lines, lambda s: length(s) > 20 AND regexp_matches(s, '(?i)(can''t|cannot|unable|refused|denied|timed out|failed|unreachable)'))[1],
                list_filter(lines, lambda s: length(s) > 20 AND regexp_matches(s, '(?i)(can''t|cannot|unable|failed|refused|denied|timed out|timeout|exception|error|invalid)'))[1],
                lines[-1], '') AS headline FROM hl)
SELECT f5.log_id, f5.service_name, f5.endpoint, f5.ts, f5.status,
       coalesce(nullif(f5.note, ''), te.tline, CASE WHEN hd.any_error THEN hd.headline END) AS reason
FROM f5 LEFT JOIN te ON te.service_name = f5.service_name AND te.trace = f5.trace LEFT JOIN hd ON hd.r_id = f5.log_id
