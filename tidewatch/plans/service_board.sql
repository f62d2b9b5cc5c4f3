-- Per service: latest gauges and last-day totals with the error rate recomputed from the sums.
WITH p AS (SELECT DISTINCT * FROM metric_points
           WHERE metric IN ('request_count', 'request_latency_p50', 'request_latency_p95', 'request_latency_p99', 'instance_count')
             AND value IS NOT NULL),
s AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, series,
             sum(value) FILTER (WHERE metric = 'request_count') AS req,
             sum(value) FILTER (WHERE metric = 'request_count' AND response_class = '5xx') AS err,
             avg(value) FILTER (WHERE metric = 'request_latency_p50') AS p50,
             avg(value) FILTER (WHERE metric = 'request_latency_p95') AS p95,
             avg(value) FILTER (WHERE metric = 'request_latency_p99') AS p99,
             avg(value) FILTER (WHERE metric = 'instance_count') AS inst
      FROM p GROUP BY ALL),
v AS (SELECT service_name, hour, CAST(trunc(coalesce(sum(req), 0)) AS BIGINT) AS request_count,
             CAST(trunc(coalesce(sum(err), 0)) AS BIGINT) AS error_count,
             avg(p50) AS p50_latency_ms, avg(p95) AS p95_latency_ms, avg(p99) AS p99_latency_ms, CAST(trunc(sum(inst)) AS INTEGER) AS instance_count
      FROM s GROUP BY ALL),
m AS (SELECT service_name, hour, request_count, error_count,
             CASE WHEN request_count > 0 THEN round(error_count * 100.0 / request_count, 3) ELSE 0.0 END AS error_rate_pct,
             p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count FROM v
      WHERE hour >= TIMESTAMP '2026-06-01 00:00:00' AND hour < TIMESTAMP '2026-07-01 00:00:00'),
e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
             http_request IS NOT NULL AS is_request, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE s END), '/') END AS path
      FROM e),
sc AS (SELECT service_name, hour, count(*) FILTER (WHERE is_error AND NOT coalesce(is_request AND status >= 500, false)) AS error_log_count
      FROM x GROUP BY ALL),
sp AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
      FROM x WHERE is_request GROUP BY ALL),
sb AS (SELECT service_name, hour,
             list({'path': path, 'requests': requests, 'errors': errors, 'error_rate_pct': round(errors * 100.0 / requests, 1)}
                  ORDER BY errors DESC, path COLLATE "C") AS bad_endpoints
      FROM sp WHERE requests >= 3 AND errors >= requests * 0.5 GROUP BY ALL),
health AS (SELECT m.*, coalesce(sc.error_log_count, 0) AS error_log_count, CAST(coalesce(len(sb.bad_endpoints), 0) AS INTEGER) AS bad_endpoint_count
           FROM m LEFT JOIN sc USING (service_name, hour) LEFT JOIN sb USING (service_name, hour)),
a AS (SELECT service_name, arg_max(hour, hour) AS latest_hour, arg_max(p95_latency_ms, hour) AS p95_latency_ms,
             arg_max(instance_count, hour) AS instance_count,
             CAST(coalesce(sum(request_count) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 00:00:00'), 0) AS BIGINT) AS requests,
             CAST(coalesce(sum(error_count) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 00:00:00'), 0) AS BIGINT) AS errors,
             CAST(coalesce(sum(error_log_count) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 00:00:00'), 0) AS BIGINT) AS error_logs,
             max(p95_latency_ms) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 00:00:00') AS worst_p95_ms,
             coalesce(bool_or(bad_endpoint_count > 0) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 00:00:00'), false) AS any_bad_endpoint
      FROM health GROUP BY service_name)
SELECT service_name, latest_hour, p95_latency_ms, instance_count, requests, errors, error_logs,
       CASE WHEN requests > 0 THEN round(errors * 100.0 / requests, 2) ELSE 0.0 END AS error_rate_pct, worst_p95_ms, any_bad_endpoint
FROM a
