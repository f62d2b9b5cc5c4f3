-- Hourly request and server-error counts per service, as maintained from a point stream.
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
      FROM s GROUP BY ALL)
SELECT service_name, hour, request_count, error_count,
       CASE WHEN request_count > 0 THEN round(error_count * 100.0 / request_count, 3) ELSE 0.0 END AS error_rate_pct
FROM v
