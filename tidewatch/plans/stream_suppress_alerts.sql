-- Four-hour suppression kept as per-key state: the same fired alerts as the replay.
WITH RECURSIVE e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE s END), '/') END AS path
      FROM e WHERE http_request IS NOT NULL),
p AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors FROM x GROUP BY ALL),
c AS (SELECT DISTINCT 'endpoint_failures' AS alert_type, service_name, hour + INTERVAL 1 HOUR AS t
      FROM p WHERE requests >= 3 AND errors >= requests * 0.5),
o AS (SELECT *, row_number() OVER (PARTITION BY alert_type, service_name ORDER BY t) AS n FROM c),
fold AS (
  SELECT alert_type, service_name, n, t, t AS last_fired, true AS fired FROM o WHERE n = 1
  UNION ALL
  SELECT o.alert_type, o.service_name, o.n, o.t,
         CASE WHEN o.t - f.last_fired >= INTERVAL 4 HOUR THEN o.t ELSE f.last_fired END,
         o.t - f.last_fired >= INTERVAL 4 HOUR
  FROM fold f JOIN o ON o.alert_type = f.alert_type AND o.service_name = f.service_name AND o.n = f.n + 1)
SELECT alert_type, service_name, t AS fired_at FROM fold WHERE fired
