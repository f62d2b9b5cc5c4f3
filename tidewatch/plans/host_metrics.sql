-- Hourly mean utilisation per host and instance.
WITH p AS (SELECT DISTINCT * FROM metric_points
           WHERE metric IN ('cpu_utilization', 'memory_utilization', 'disk_utilization') AND value IS NOT NULL)
SELECT service_name AS host, series AS instance_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
       round(avg(value) FILTER (WHERE metric = 'cpu_utilization'), 3) AS cpu_pct,
       round(avg(value) FILTER (WHERE metric = 'memory_utilization'), 3) AS memory_pct,
       round(avg(value) FILTER (WHERE metric = 'disk_utilization'), 3) AS disk_pct
FROM p GROUP BY ALL
