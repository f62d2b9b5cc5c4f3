-- Per vendor and hour of the last 30 days: log lines naming it and errors among them.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id),
w AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, lower(substring(CASE WHEN http_request IS NOT NULL THEN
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
         payload, '') END, 1, 4000)) AS l,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false)
               OR regexp_matches(substring(CASE WHEN http_request IS NOT NULL THEN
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
         payload, '') END, 1, 4000), '(?i)(error|exception|failed|timed out|timeout|\b5[0-9][0-9]\b)') AS err
      FROM e WHERE ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
prov AS (SELECT DISTINCT provider FROM vendor_payloads),
hits AS (SELECT p.provider, w.hour, count(*) AS mentions, count(*) FILTER (WHERE w.err) AS errors
         FROM w JOIN prov p ON contains(w.l, lower(p.provider)) GROUP BY ALL),
grid AS (SELECT provider, unnest(generate_series(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour FROM prov),
counts AS (SELECT g.provider, g.hour, coalesce(h.mentions, 0) AS mentions, coalesce(h.errors, 0) AS errors,
                  CASE WHEN coalesce(h.mentions, 0) > 0 THEN h.errors * 100.0 / h.mentions END AS error_rate_pct
           FROM grid g LEFT JOIN hits h USING (provider, hour))
SELECT * FROM counts
