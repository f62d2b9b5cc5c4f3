-- Server-error requests that were timeouts: 504, a timeout note, or latency within 5 s of 300 s.
WITH e AS (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id),
r AS (SELECT log_id, payload, http_request.status AS status,
             regexp_replace(trim(coalesce(http_request.latency, '')), 's+$', '') AS lat FROM e WHERE http_request.status >= 500),
l AS (SELECT *, coalesce(CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(lat AS DOUBLE) END, 0.0) AS latency_s FROM r)
SELECT log_id, status, latency_s,
       status = 504 OR contains(lower(coalesce(payload, '')), 'maximum request timeout') OR latency_s >= 295 AS timeout
FROM l
