-- Hourly host utilisation beside the name and state of the newest listing row polled before the hour's end.
WITH l AS (SELECT DISTINCT instance_id, polled_at AT TIME ZONE 'UTC' AS polled_at, name_tag, state FROM host_listing),
p AS (SELECT DISTINCT * FROM metric_points
      WHERE metric IN ('cpu_utilization', 'memory_utilization', 'disk_utilization') AND value IS NOT NULL),
m AS (SELECT series AS instance_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             round(avg(value) FILTER (WHERE metric = 'cpu_utilization'), 3) AS cpu_pct,
             round(avg(value) FILTER (WHERE metric = 'memory_utilization'), 3) AS memory_pct,
             round(avg(value) FILTER (WHERE metric = 'disk_utilization'), 3) AS disk_pct
      FROM p GROUP BY ALL),
h AS (SELECT instance_id, hour FROM m UNION SELECT instance_id, date_trunc('hour', polled_at) FROM l),
e AS (SELECT *, hour + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS last_moment FROM h)
SELECT e.instance_id, e.hour, coalesce(nullif(trim(l.name_tag), ''), e.instance_id) AS host, l.state, m.cpu_pct, m.memory_pct, m.disk_pct
FROM e ASOF LEFT JOIN l ON e.instance_id = l.instance_id AND e.last_moment >= l.polled_at
LEFT JOIN m ON m.instance_id = e.instance_id AND m.hour = e.hour
