-- Newest lines of every job (its latest execution, last two days) and service (last day), at most 200 each.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id),
w AS (SELECT * FROM e WHERE ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - CASE WHEN kind = 'run_job' THEN INTERVAL 48 HOUR ELSE INTERVAL 24 HOUR END),
lx AS (SELECT kind, service_name, arg_max(execution, (ts, execution)) AS ex FROM w WHERE kind = 'run_job' GROUP BY ALL),
k AS (SELECT w.* FROM w LEFT JOIN lx USING (kind, service_name) WHERE w.kind <> 'run_job' OR w.execution IS NOT DISTINCT FROM lx.ex),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, service_name ORDER BY ts DESC, log_id DESC) AS rank FROM k)
SELECT kind, service_name AS name, CAST(rank AS INTEGER) AS rank, log_id, ts AT TIME ZONE 'UTC' AS ts,
       coalesce(severity, 'DEFAULT') AS severity, execution, substring(CASE WHEN http_request IS NOT NULL THEN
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
FROM r WHERE rank <= 200
