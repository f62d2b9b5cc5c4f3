-- Errors of the last day tied to no request trace and outside every failed request's span.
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
rt AS (SELECT DISTINCT service_name, trace FROM e WHERE is_request AND trace IS NOT NULL),
cand AS (SELECT * FROM e WHERE NOT is_request AND is_error
           AND (trace IS NULL OR NOT EXISTS (SELECT 1 FROM rt WHERE rt.service_name = e.service_name AND rt.trace = e.trace))),
fr AS (SELECT service_name, ts AS r_start, ts + to_microseconds(CAST((latency_s + 1) * 1000000 AS BIGINT)) AS r_end FROM e WHERE is_request AND status >= 500),
bg AS (SELECT c.* FROM cand c WHERE NOT EXISTS (SELECT 1 FROM fr WHERE fr.service_name = c.service_name AND c.ts >= fr.r_start AND c.ts <= fr.r_end))
SELECT log_id, service_name, ts, line FROM bg
