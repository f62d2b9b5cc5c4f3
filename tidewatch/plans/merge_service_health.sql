-- Yesterday's stored health rows with the last day's freshly computed rows merged in by service and hour.
WITH tg_p AS (SELECT DISTINCT * FROM (SELECT * FROM metric_points WHERE ts < TIMESTAMPTZ '2026-06-30 00:00:00+00') mp
           WHERE metric IN ('request_count', 'request_latency_p50', 'request_latency_p95', 'request_latency_p99', 'instance_count')
             AND value IS NOT NULL),
tg_s AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, series,
             sum(value) FILTER (WHERE metric = 'request_count') AS req,
             sum(value) FILTER (WHERE metric = 'request_count' AND response_class = '5xx') AS err,
             avg(value) FILTER (WHERE metric = 'request_latency_p50') AS p50,
             avg(value) FILTER (WHERE metric = 'request_latency_p95') AS p95,
             avg(value) FILTER (WHERE metric = 'request_latency_p99') AS p99,
             avg(value) FILTER (WHERE metric = 'instance_count') AS inst
      FROM tg_p GROUP BY ALL),
tg_v AS (SELECT service_name, hour, CAST(trunc(coalesce(sum(req), 0)) AS BIGINT) AS request_count,
             CAST(trunc(coalesce(sum(err), 0)) AS BIGINT) AS error_count,
             avg(p50) AS p50_latency_ms, avg(p95) AS p95_latency_ms, avg(p99) AS p99_latency_ms, CAST(trunc(sum(inst)) AS INTEGER) AS instance_count
      FROM tg_s GROUP BY ALL),
tg_m AS (SELECT service_name, hour, request_count, error_count,
             CASE WHEN request_count > 0 THEN round(error_count * 100.0 / request_count, 3) ELSE 0.0 END AS error_rate_pct,
             p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count FROM tg_v
      WHERE hour >= TIMESTAMP '2026-05-31 00:00:00' AND hour < TIMESTAMP '2026-06-30 00:00:00'),
tg_e AS (SELECT DISTINCT ON (log_id) * FROM (SELECT * FROM log_entries WHERE ts < TIMESTAMPTZ '2026-06-30 00:00:00+00') le WHERE kind = 'run_service' ORDER BY log_id),
tg_x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
             http_request IS NOT NULL AS is_request, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda tg_s: CASE WHEN regexp_full_match(tg_s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE tg_s END), '/') END AS path
      FROM tg_e),
tg_sc AS (SELECT service_name, hour, count(*) FILTER (WHERE is_error AND NOT coalesce(is_request AND status >= 500, false)) AS error_log_count
      FROM tg_x GROUP BY ALL),
tg_sp AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
      FROM tg_x WHERE is_request GROUP BY ALL),
tg_sb AS (SELECT service_name, hour,
             list({'path': path, 'requests': requests, 'errors': errors, 'error_rate_pct': round(errors * 100.0 / requests, 1)}
                  ORDER BY errors DESC, path COLLATE "C") AS bad_endpoints
      FROM tg_sp WHERE requests >= 3 AND errors >= requests * 0.5 GROUP BY ALL),
tg_health AS (SELECT tg_m.*, coalesce(tg_sc.error_log_count, 0) AS error_log_count, CAST(coalesce(len(tg_sb.bad_endpoints), 0) AS INTEGER) AS bad_endpoint_count
           FROM tg_m LEFT JOIN tg_sc USING (service_name, hour) LEFT JOIN tg_sb USING (service_name, hour)),
sr_p AS (SELECT DISTINCT * FROM metric_points
           WHERE metric IN ('request_count', 'request_latency_p50', 'request_latency_p95', 'request_latency_p99', 'instance_count')
             AND value IS NOT NULL),
sr_s AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, series,
             sum(value) FILTER (WHERE metric = 'request_count') AS req,
             sum(value) FILTER (WHERE metric = 'request_count' AND response_class = '5xx') AS err,
             avg(value) FILTER (WHERE metric = 'request_latency_p50') AS p50,
             avg(value) FILTER (WHERE metric = 'request_latency_p95') AS p95,
             avg(value) FILTER (WHERE metric = 'request_latency_p99') AS p99,
             avg(value) FILTER (WHERE metric = 'instance_count') AS inst
      FROM sr_p GROUP BY ALL),
sr_v AS (SELECT service_name, hour, CAST(trunc(coalesce(sum(req), 0)) AS BIGINT) AS request_count,
             CAST(trunc(coalesce(sum(err), 0)) AS BIGINT) AS error_count,
             avg(p50) AS p50_latency_ms, avg(p95) AS p95_latency_ms, avg(p99) AS p99_latency_ms, CAST(trunc(sum(inst)) AS INTEGER) AS instance_count
      FROM sr_s GROUP BY ALL),
sr_m AS (SELECT service_name, hour, request_count, error_count,
             CASE WHEN request_count > 0 THEN round(error_count * 100.0 / request_count, 3) ELSE 0.0 END AS error_rate_pct,
             p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count FROM sr_v
      WHERE hour >= TIMESTAMP '2026-06-30 00:00:00' AND hour < TIMESTAMP '2026-07-01 00:00:00'),
sr_e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
sr_x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
             http_request IS NOT NULL AS is_request, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda sr_s: CASE WHEN regexp_full_match(sr_s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE sr_s END), '/') END AS path
      FROM sr_e),
sr_sc AS (SELECT service_name, hour, count(*) FILTER (WHERE is_error AND NOT coalesce(is_request AND status >= 500, false)) AS error_log_count
      FROM sr_x GROUP BY ALL),
sr_sp AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
      FROM sr_x WHERE is_request GROUP BY ALL),
sr_sb AS (SELECT service_name, hour,
             list({'path': path, 'requests': requests, 'errors': errors, 'error_rate_pct': round(errors * 100.0 / requests, 1)}
                  ORDER BY errors DESC, path COLLATE "C") AS bad_endpoints
      FROM sr_sp WHERE requests >= 3 AND errors >= requests * 0.5 GROUP BY ALL),
sr_health AS (SELECT sr_m.*, coalesce(sr_sc.error_log_count, 0) AS error_log_count, CAST(coalesce(len(sr_sb.bad_endpoints), 0) AS INTEGER) AS bad_endpoint_count
           FROM sr_m LEFT JOIN sr_sc USING (service_name, hour) LEFT JOIN sr_sb USING (service_name, hour)),
target AS (SELECT service_name, hour, request_count, error_count, error_rate_pct, p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count, CAST(error_log_count AS BIGINT) AS error_log_count, bad_endpoint_count FROM tg_health),
source AS (SELECT service_name, hour, request_count, error_count, error_rate_pct, p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count, CAST(error_log_count AS BIGINT) AS error_log_count, bad_endpoint_count FROM sr_health)
SELECT * FROM source
UNION ALL
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.service_name = t.service_name AND s.hour = t.hour)
