-- All alerts, most severe and newest first, first 50 for display.
WITH RECURSIVE ia_h AS (SELECT DISTINCT * FROM check_history WHERE run_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
ia_s AS (SELECT database_name, table_name,
             CASE WHEN check_type = 'reconciliation' THEN 'rule:' || rule_id ELSE variable END AS variable,
             check_type, run_ts, max(CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END) AS rk,
             arg_min(observed, (-CASE status WHEN 'fail' THEN 2 WHEN 'warn' THEN 1 ELSE 0 END, observed)) AS obs
      FROM ia_h GROUP BY ALL),
ia_f AS (SELECT *, CASE WHEN check_type = 'reconciliation' THEN rk = 2 ELSE rk >= 1 END AS opener, rk = 0 AS closer FROM ia_s),
ia_g AS (SELECT *, sum(CAST(closer AS INTEGER)) OVER (PARTITION BY database_name, table_name, variable, check_type ORDER BY run_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - CAST(closer AS INTEGER) AS seg FROM ia_f),
ia_o AS (SELECT database_name, table_name, variable, check_type, seg, min(run_ts) FILTER (WHERE opener) AS opened_at,
             arg_min(rk, run_ts) FILTER (WHERE opener) AS orank, arg_min(obs, run_ts) FILTER (WHERE opener) AS observed,
             max(run_ts) FILTER (WHERE closer) AS resolved_at
      FROM ia_g GROUP BY ALL),
ia_inc AS (SELECT sha256(database_name || '|' || table_name || '|' || variable || '|' || check_type || '|' ||
                      strftime(opened_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')) AS incident_id,
               database_name, table_name, variable, check_type, opened_at AT TIME ZONE 'UTC' AS opened_at,
               resolved_at AT TIME ZONE 'UTC' AS resolved_at, CASE WHEN orank = 2 THEN 'critical' ELSE 'warn' END AS severity, observed
        FROM ia_o WHERE opened_at IS NOT NULL),
ia_det AS (SELECT 'quality_' || check_type AS alert_type, severity, table_name AS subject, opened_at AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM ia_inc),
er_p AS (SELECT DISTINCT * FROM metric_points WHERE metric = 'request_count' AND value IS NOT NULL),
er_h AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, trunc(sum(value)) AS req,
             trunc(coalesce(sum(value) FILTER (WHERE response_class = '5xx'), 0)) AS err FROM er_p GROUP BY ALL),
er_a AS (SELECT service_name, hour, CASE WHEN req > 0 THEN round(err * 100.0 / req, 3) ELSE 0.0 END AS rate FROM er_h
      UNION ALL
      SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC'), 0.0 FROM metric_points
      WHERE metric IN ('request_latency_p50', 'request_latency_p95', 'request_latency_p99', 'instance_count') AND value IS NOT NULL
        AND (service_name, date_trunc('hour', ts AT TIME ZONE 'UTC')) NOT IN (SELECT (service_name, hour) FROM er_h)),
er_d AS (SELECT DISTINCT * FROM er_a),
er_s AS (SELECT service_name,
             avg(rate) FILTER (WHERE hour >= TIMESTAMP '2026-06-30 22:00:00' AND hour < TIMESTAMP '2026-07-01 00:00:00') AS recent_pct,
             avg(rate) FILTER (WHERE hour >= TIMESTAMP '2026-06-24 00:00:00' AND hour < TIMESTAMP '2026-06-30 22:00:00') AS baseline_pct
      FROM er_d GROUP BY service_name),
er_det AS (SELECT alert_type, severity, service_name AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT service_name, 'error_rate_spike' AS alert_type, 'critical' AS severity, recent_pct, baseline_pct
FROM er_s WHERE recent_pct > 5 AND baseline_pct IS NOT NULL AND recent_pct > 2 * baseline_pct)),
jd_r AS (SELECT DISTINCT ON (execution) * FROM job_runs ORDER BY execution),
jd_d AS (SELECT job_name, completion_time, floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000) AS ms
      FROM jd_r WHERE completion_time IS NOT NULL),
jd_a AS (SELECT job_name,
             quantile_cont(ms, 0.95) FILTER (WHERE completion_time >= TIMESTAMPTZ '2026-06-30 20:00:00+00' AND completion_time < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS recent_p95_ms,
             quantile_cont(ms, 0.95) FILTER (WHERE completion_time >= TIMESTAMPTZ '2026-06-17 00:00:00+00' AND completion_time < TIMESTAMPTZ '2026-06-30 20:00:00+00') AS baseline_p95_ms
      FROM jd_d GROUP BY job_name),
jd_det AS (SELECT alert_type, severity, job_name AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT job_name, 'job_duration_drift' AS alert_type, 'warn' AS severity, recent_p95_ms, baseline_p95_ms
FROM jd_a WHERE recent_p95_ms > 60000 AND baseline_p95_ms IS NOT NULL AND recent_p95_ms > 1.5 * baseline_p95_ms)),
hp_p AS (SELECT DISTINCT * FROM metric_points
           WHERE metric IN ('cpu_utilization', 'memory_utilization', 'disk_utilization') AND value IS NOT NULL
             AND ts >= TIMESTAMPTZ '2026-06-30 22:00:00+00' AND ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
hp_m AS (SELECT service_name AS host, avg(value) FILTER (WHERE metric = 'cpu_utilization') AS cpu_pct,
             avg(value) FILTER (WHERE metric = 'memory_utilization') AS memory_pct,
             avg(value) FILTER (WHERE metric = 'disk_utilization') AS disk_pct FROM hp_p GROUP BY ALL),
hp_det AS (SELECT alert_type, severity, host AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT host, 'host_pressure' AS alert_type, CASE WHEN coalesce(memory_pct > 90, false) THEN 'critical' ELSE 'warn' END AS severity,
       cpu_pct, memory_pct, disk_pct,
       list_filter(['cpu', 'memory', 'disk'], lambda x: (x = 'cpu' AND coalesce(cpu_pct > 85, false)) OR (x = 'memory' AND coalesce(memory_pct > 90, false))
                                              OR (x = 'disk' AND coalesce(disk_pct > 85, false))) AS breached
FROM hp_m WHERE coalesce(cpu_pct > 85, false) OR coalesce(memory_pct > 90, false) OR coalesce(disk_pct > 85, false))),
jp_r AS (SELECT DISTINCT ON (execution) * FROM job_runs ORDER BY execution),
jp_b AS (SELECT job_name, quantile_cont(floor((epoch_us(completion_time) - epoch_us(coalesce(start_time, create_time))) / 1000), 0.95) AS p95
      FROM jp_r WHERE create_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 14 DAY AND create_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND completion_time IS NOT NULL GROUP BY job_name),
jp_n AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY create_time DESC, execution DESC) AS rn
      FROM jp_r WHERE create_time <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
jp_j AS (SELECT jp_n.*, jp_b.p95,
             greatest(0, floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(coalesce(start_time, create_time))) / 1000)) AS elapsed
      FROM jp_n LEFT JOIN jp_b USING (job_name) WHERE rn = 1),
jp_s AS (SELECT *, CASE WHEN completion_time IS NOT NULL AND cancelled_count > 0 THEN 'cancelled'
                     WHEN completion_time IS NOT NULL AND failed_count > 0 THEN 'failed'
                     WHEN completion_time IS NOT NULL THEN 'succeeded'
                     WHEN elapsed > greatest(900000, coalesce(3 * p95, 0)) THEN 'stuck' ELSE 'running' END AS job_status FROM jp_j),
jp_js AS (SELECT job_name, job_status,
              CASE WHEN completion_time IS NOT NULL THEN completion_time ELSE coalesce(start_time, create_time) END AS last_run
       FROM jp_s),
jp_sch AS (SELECT scheduler_name, schedule, coalesce(time_zone, 'UTC') AS tz,
               nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '') AS job_name,
               string_split(trim(regexp_replace(schedule, '\s+', ' ', 'g')), ' ') AS fields
        FROM job_schedules WHERE http_uri IS NOT NULL),
jp_items AS (SELECT scheduler_name, i AS fi, unnest(string_split(fields[i], ',')) AS item
          FROM jp_sch, LATERAL (SELECT unnest(generate_series(1, 5)) AS i) g WHERE len(fields) = 5),
jp_parsed AS (
  SELECT scheduler_name, fi, item,
         [0, 0, 1, 1, 0][fi] AS lo, [59, 23, 31, 12, 7][fi] AS hi,
         regexp_full_match(item, '(\*|[0-9]+|[0-9]+-[0-9]+)(/[0-9]+)?') AS ok_shape,
         regexp_extract(item, '^([^/]*)', 1) AS base, nullif(regexp_extract(item, '/([0-9]+)$', 1), '') AS step_txt
  FROM jp_items),
jp_bounds AS (
  SELECT *, CASE WHEN base = '*' THEN lo ELSE TRY_CAST(regexp_extract(base, '^([0-9]+)', 1) AS INTEGER) END AS a,
            CASE WHEN base = '*' THEN hi WHEN contains(base, '-') THEN TRY_CAST(regexp_extract(base, '-([0-9]+)$', 1) AS INTEGER)
                 WHEN step_txt IS NOT NULL THEN hi ELSE TRY_CAST(regexp_extract(base, '^([0-9]+)', 1) AS INTEGER) END AS jp_b,
            coalesce(TRY_CAST(step_txt AS INTEGER), 1) AS jp_st
  FROM jp_parsed),
jp_vals AS (SELECT scheduler_name, fi, bool_and(ok_shape AND a >= lo AND jp_b <= hi AND a <= jp_b AND jp_st >= 1) AS ok,
                list(DISTINCT v) AS allowed
         FROM (SELECT *, unnest(CASE WHEN ok_shape AND a >= lo AND jp_b <= hi AND a <= jp_b AND jp_st >= 1 THEN generate_series(a, jp_b, jp_st) ELSE [] END) AS v
               FROM jp_bounds) q GROUP BY ALL),
jp_cron AS (SELECT s2.scheduler_name, s2.job_name, s2.tz, s2.fields,
                max(CASE WHEN fi = 1 THEN allowed END) AS mi, max(CASE WHEN fi = 2 THEN allowed END) AS ho,
                max(CASE WHEN fi = 3 THEN allowed END) AS dm, max(CASE WHEN fi = 4 THEN allowed END) AS mo,
                list_transform(max(CASE WHEN fi = 5 THEN allowed END), lambda d: d % 7) AS dw,
                bool_and(ok) AND count(DISTINCT fi) = 5 AS valid
         FROM jp_sch s2 JOIN jp_vals USING (scheduler_name) GROUP BY ALL),
jp_cand AS (
  SELECT c.scheduler_name, c.job_name, jp_js.last_run, c.tz, c.mi, c.ho, c.dm, c.mo, c.dw,
         starts_with(c.fields[3], '*') AS dom_any, starts_with(c.fields[5], '*') AS dow_any
  FROM jp_cron c JOIN jp_js ON jp_js.job_name = c.job_name WHERE c.valid AND jp_js.job_status NOT IN ('running', 'stuck')),
jp_mins AS (
  SELECT jp_cand.*, t FROM jp_cand,
    LATERAL (SELECT unnest(generate_series(date_trunc('minute', last_run) + INTERVAL 1 MINUTE,
                                           date_trunc('minute', last_run) + INTERVAL 400 DAY, INTERVAL 1 MINUTE)) AS t) g),
jp_loc AS (SELECT *, timezone(tz, t) AS lt FROM jp_mins),
jp_hit AS (
  SELECT scheduler_name, min(t) AS next_due FROM jp_loc
  WHERE list_contains(mi, minute(lt)) AND list_contains(ho, hour(lt)) AND list_contains(mo, month(lt))
    AND CASE WHEN dom_any AND dow_any THEN true WHEN dom_any THEN list_contains(dw, dayofweek(lt))
             WHEN dow_any THEN list_contains(dm, day(lt)) ELSE list_contains(dm, day(lt)) OR list_contains(dw, dayofweek(lt)) END
  GROUP BY scheduler_name),
jp_missed AS (SELECT DISTINCT jp_cand.job_name FROM jp_cand JOIN jp_hit USING (scheduler_name)
           WHERE TIMESTAMPTZ '2026-07-01 00:00:00+00' - jp_hit.next_due > INTERVAL 60 MINUTE),
jp_enabled AS (SELECT DISTINCT nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '') AS job_name
            FROM job_schedules WHERE state = 'ENABLED' AND http_uri IS NOT NULL),
jp_st AS (SELECT jp_js.job_name,
              CASE WHEN jp_js.job_name IN (SELECT job_name FROM jp_missed) AND jp_js.job_status IN ('succeeded', 'failed') THEN 'missed' ELSE jp_js.job_status END AS state
       FROM jp_js WHERE jp_js.job_name IN (SELECT job_name FROM jp_enabled WHERE job_name IS NOT NULL)),
jp_det AS (SELECT alert_type, severity, job_name AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT job_name, 'job_' || state AS alert_type, CASE WHEN state IN ('failed', 'missed') THEN 'critical' ELSE 'warn' END AS severity, state
FROM jp_st WHERE state IN ('failed', 'missed', 'cancelled', 'stuck'))),
sf_p AS (SELECT DISTINCT * FROM metric_points
           WHERE metric IN ('request_count', 'request_latency_p50', 'request_latency_p95', 'request_latency_p99', 'instance_count')
             AND value IS NOT NULL),
sf_s AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, series,
             sum(value) FILTER (WHERE metric = 'request_count') AS req,
             sum(value) FILTER (WHERE metric = 'request_count' AND response_class = '5xx') AS err,
             avg(value) FILTER (WHERE metric = 'request_latency_p50') AS p50,
             avg(value) FILTER (WHERE metric = 'request_latency_p95') AS p95,
             avg(value) FILTER (WHERE metric = 'request_latency_p99') AS p99,
             avg(value) FILTER (WHERE metric = 'instance_count') AS inst
      FROM sf_p GROUP BY ALL),
sf_v AS (SELECT service_name, hour, CAST(trunc(coalesce(sum(req), 0)) AS BIGINT) AS request_count,
             CAST(trunc(coalesce(sum(err), 0)) AS BIGINT) AS error_count,
             avg(p50) AS p50_latency_ms, avg(p95) AS p95_latency_ms, avg(p99) AS p99_latency_ms, CAST(trunc(sum(inst)) AS INTEGER) AS instance_count
      FROM sf_s GROUP BY ALL),
sf_m AS (SELECT service_name, hour, request_count, error_count,
             CASE WHEN request_count > 0 THEN round(error_count * 100.0 / request_count, 3) ELSE 0.0 END AS error_rate_pct,
             p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count FROM sf_v
      WHERE hour >= TIMESTAMP '2026-06-01 00:00:00' AND hour < TIMESTAMP '2026-07-01 00:00:00'),
sf_e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
sf_x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
             http_request IS NOT NULL AS is_request, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda sf_s: CASE WHEN regexp_full_match(sf_s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE sf_s END), '/') END AS path
      FROM sf_e),
sf_sc AS (SELECT service_name, hour, count(*) FILTER (WHERE is_error AND NOT coalesce(is_request AND status >= 500, false)) AS error_log_count
      FROM sf_x GROUP BY ALL),
sf_sp AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
      FROM sf_x WHERE is_request GROUP BY ALL),
sf_sb AS (SELECT service_name, hour,
             list({'path': path, 'requests': requests, 'errors': errors, 'error_rate_pct': round(errors * 100.0 / requests, 1)}
                  ORDER BY errors DESC, path COLLATE "C") AS bad_endpoints
      FROM sf_sp WHERE requests >= 3 AND errors >= requests * 0.5 GROUP BY ALL),
sf_health AS (SELECT sf_m.*, coalesce(sf_sc.error_log_count, 0) AS error_log_count, CAST(coalesce(len(sf_sb.bad_endpoints), 0) AS INTEGER) AS bad_endpoint_count
           FROM sf_m LEFT JOIN sf_sc USING (service_name, hour) LEFT JOIN sf_sb USING (service_name, hour)),
sf_l AS (SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY hour DESC) AS rn FROM sf_health),
sf_det AS (SELECT alert_type, severity, service_name AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT service_name, 'silent_failure' AS alert_type, 'warn' AS severity, hour, error_log_count, error_rate_pct
FROM sf_l WHERE rn = 1 AND error_log_count >= 3 AND coalesce(error_rate_pct, 0) < 5)),
ef_e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
ef_x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
             coalesce(upper(severity) IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error,
             http_request IS NOT NULL AS is_request, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE s END), '/') END AS path
      FROM ef_e),
ef_sc AS (SELECT service_name, hour, count(*) FILTER (WHERE is_error AND NOT coalesce(is_request AND status >= 500, false)) AS error_log_count
      FROM ef_x GROUP BY ALL),
ef_sp AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
      FROM ef_x WHERE is_request GROUP BY ALL),
ef_sb AS (SELECT service_name, hour,
             list({'path': path, 'requests': requests, 'errors': errors, 'error_rate_pct': round(errors * 100.0 / requests, 1)}
                  ORDER BY errors DESC, path COLLATE "C") AS bad_endpoints
      FROM ef_sp WHERE requests >= 3 AND errors >= requests * 0.5 GROUP BY ALL),
ef_sig AS (SELECT ef_sc.service_name, ef_sc.hour, coalesce(ef_sb.bad_endpoints, []) AS bad FROM ef_sc LEFT JOIN ef_sb USING (service_name, hour)),
ef_l AS (SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY hour DESC) AS rn FROM ef_sig),
ef_det AS (SELECT alert_type, severity, service_name AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT service_name, 'endpoint_failures' AS alert_type, 'warn' AS severity, hour,
       bad[1].path AS worst_path, bad[1].errors AS worst_errors, bad[1].error_rate_pct AS worst_rate_pct, CAST(len(bad) - 1 AS INTEGER) AS more
FROM ef_l WHERE rn = 1 AND len(bad) > 0)),
ad_e AS (SELECT DISTINCT ON (log_id) * FROM log_entries ORDER BY log_id),
ad_w AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, lower(substring(CASE WHEN http_request IS NOT NULL THEN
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
      FROM ad_e WHERE ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
ad_prov AS (SELECT DISTINCT provider FROM vendor_payloads),
ad_hits AS (SELECT p.provider, ad_w.hour, count(*) AS mentions, count(*) FILTER (WHERE ad_w.err) AS errors
         FROM ad_w JOIN ad_prov p ON contains(ad_w.l, lower(p.provider)) GROUP BY ALL),
ad_grid AS (SELECT provider, unnest(generate_series(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour FROM ad_prov),
ad_counts AS (SELECT g.provider, g.hour, coalesce(h.mentions, 0) AS mentions, coalesce(h.errors, 0) AS errors,
                  CASE WHEN coalesce(h.mentions, 0) > 0 THEN h.errors * 100.0 / h.mentions END AS error_rate_pct
           FROM ad_grid g LEFT JOIN ad_hits h USING (provider, hour)),
ad_lh AS (SELECT provider, arg_max(hour, hour) AS hour, arg_max(error_rate_pct, hour) AS error_rate_pct FROM ad_counts
      WHERE hour >= TIMESTAMP '2026-06-30 22:00:00' AND mentions > 0 GROUP BY provider),
ad_det AS (SELECT alert_type, severity, provider AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, provider FROM (SELECT provider, 'api_degradation' AS alert_type, 'warn' AS severity, hour, error_rate_pct FROM ad_lh WHERE error_rate_pct > 10)),
bb_ok AS (SELECT * FROM vendor_payloads WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
bb_usage AS (
  SELECT provider, fetched_at, json_extract_string(li, '$.name') AS resource, TRY_CAST(json_extract_string(d, '$.date') AS DATE) AS day,
         TRY_CAST(json_extract(li, '$.cost.amount') AS DOUBLE) AS amount, false AS bb_credit
  FROM (SELECT provider, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS d FROM bb_ok WHERE format = 'usage_cost') a,
       LATERAL (SELECT unnest(CAST(json_extract(a.d, '$.line_items') AS JSON[])) AS li) b),
bb_invoice AS (
  SELECT provider, fetched_at, json_extract_string(r, '$.service') AS resource, TRY_CAST(json_extract_string(r, '$.day') AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(r, '$.amount'), ',', '') AS DOUBLE) AS amount, false AS bb_credit
  FROM (SELECT provider, fetched_at, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM bb_ok WHERE format = 'invoice_lines')),
bb_credit AS (
  SELECT provider, fetched_at, '*' AS resource, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
         TRY_CAST(json_extract_string(body, '$.credits_used_today') AS DOUBLE) AS amount, true AS bb_credit
  FROM bb_ok WHERE format = 'credit_balance'),
bb_rows_ AS (SELECT * FROM bb_usage UNION ALL SELECT * FROM bb_invoice UNION ALL SELECT * FROM bb_credit),
bb_kept AS (SELECT * FROM bb_rows_ WHERE amount IS NOT NULL AND day IS NOT NULL AND resource IS NOT NULL AND (bb_credit OR amount > 0)),
bb_vendor AS (SELECT provider AS source, resource, day, arg_max(amount, (fetched_at, amount)) AS cost_usd FROM bb_kept GROUP BY ALL),
bb_bill AS (SELECT DISTINCT * FROM billing_export WHERE cost > 0 AND currency_conversion_rate <> 0),
bb_cloud AS (SELECT 'cloud' AS source, service.description AS resource, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day,
                 sum(cost / currency_conversion_rate) AS cost_usd FROM bb_bill GROUP BY ALL),
bb_daily AS (SELECT * FROM bb_cloud UNION ALL SELECT * FROM bb_vendor),
bb_budgets AS (SELECT * FROM (VALUES ('cloud', '*', 5000.0), ('cloud', 'Model API', 500.0), ('acme_llm', '*', 300.0),
                                  ('scraperhub', '*', 200.0), ('mailrelay', '*', 0.0)) b(source, resource, budget_usd)),
bb_proj0 AS (
  SELECT d.*, CASE WHEN coalesce(e.budget_usd, 0) <> 0 THEN e.budget_usd ELSE s.budget_usd END AS budget_usd,
         sum(d.cost_usd) OVER (PARTITION BY d.source, d.resource, date_trunc('month', d.day) ORDER BY d.day
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_cost
  FROM bb_daily d LEFT JOIN bb_budgets e ON e.source = d.source AND e.resource = d.resource
               LEFT JOIN bb_budgets s ON s.source = d.source AND s.resource = '*'),
bb_proj AS (
  SELECT source, resource, day, cost_usd, budget_usd, mtd_cost,
         CASE WHEN coalesce(budget_usd, 0) <> 0 THEN round(cost_usd * day(last_day(day)) * 100 / (day(day) * budget_usd) + 1e-9, 2) END AS pct_as_coded,
         CASE WHEN coalesce(budget_usd, 0) <> 0 THEN round(mtd_cost * day(last_day(day)) * 100 / (day(day) * budget_usd) + 1e-9, 2) END AS pct_mtd
  FROM bb_proj0),
bb_det AS (SELECT alert_type, severity, source AS subject, TIMESTAMP '2026-07-01 00:00:00' AS fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT source, resource, pct_mtd, 'budget_burn' AS alert_type, CASE WHEN pct_mtd >= 90 THEN 'critical' ELSE 'warn' END AS severity
FROM bb_proj WHERE day = DATE '2026-06-30' AND pct_mtd >= 70)),
ps_p AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM vendor_payloads WHERE format IN ('status_indicator', 'incident_feed')),
ps_ind AS (
  SELECT provider, fetched_at,
         http_status = 200 AND coalesce(json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status.indicator') IS NOT NULL, false) AS good, j
  FROM ps_p WHERE format = 'status_indicator'),
ps_ind_out AS (
  SELECT provider, fetched_at,
         CASE WHEN good THEN coalesce(CASE json_extract_string(j, '$.status.indicator') WHEN 'none' THEN 'operational' WHEN 'minor' THEN 'degraded'
                                           WHEN 'major' THEN 'partial_outage' WHEN 'critical' THEN 'major_outage' END, 'unknown')
              ELSE 'unknown' END AS overall_status,
         CASE WHEN good THEN coalesce((SELECT list(json_extract_string(c, '$.name'))
                                       FROM (SELECT unnest(TRY_CAST(coalesce(json_extract(j, '$.components'), '[]') AS JSON[])) AS c) q
                                       WHERE coalesce(json_extract_string(c, '$.status'), '') <> 'operational'), [])
              ELSE [] END AS affected_components
  FROM ps_ind),
ps_feed AS (SELECT provider, fetched_at, http_status = 200 AND coalesce(json_type(j) = 'ARRAY', false) AS good, j FROM ps_p WHERE format = 'incident_feed'),
ps_inc AS (SELECT f.provider, f.fetched_at, i FROM ps_feed f, LATERAL (SELECT unnest(TRY_CAST(f.j AS JSON[])) AS i) u
        WHERE f.good AND (json_extract(i, '$.end') IS NULL OR json_type(json_extract(i, '$.end')) = 'NULL')),
ps_worst AS (SELECT provider, fetched_at, min(CASE json_extract_string(i, '$.severity') WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 END) AS w
          FROM ps_inc GROUP BY ALL),
ps_comps AS (SELECT provider, fetched_at, list(DISTINCT t ORDER BY t) AS c FROM (
            SELECT provider, fetched_at, json_extract_string(a, '$.title') AS t
            FROM ps_inc, LATERAL (SELECT unnest(TRY_CAST(coalesce(json_extract(i, '$.affected_products'), '[]') AS JSON[])) AS a) v) z
          WHERE t IS NOT NULL GROUP BY ALL),
ps_fo AS (SELECT f.provider, f.fetched_at,
              CASE WHEN NOT f.good THEN 'unknown' WHEN w.w = 1 THEN 'major_outage' WHEN w.w = 2 THEN 'partial_outage' WHEN w.w = 3 THEN 'degraded'
                   ELSE 'operational' END AS overall_status,
              CASE WHEN NOT f.good THEN [] ELSE coalesce(c.c, []) END AS affected_components
       FROM ps_feed f LEFT JOIN ps_worst w ON w.provider = f.provider AND w.fetched_at = f.fetched_at
                   LEFT JOIN ps_comps c ON c.provider = f.provider AND c.fetched_at = f.fetched_at),
ps_out AS (SELECT provider, fetched_at AT TIME ZONE 'UTC' AS polled_at, overall_status, affected_components FROM ps_ind_out
UNION ALL
SELECT provider, fetched_at AT TIME ZONE 'UTC', overall_status, affected_components FROM ps_fo),
su_e AS (SELECT DISTINCT ON (log_id) * FROM log_entries WHERE kind = 'run_service' ORDER BY log_id),
su_x AS (SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, http_request.status AS status,
             CASE WHEN http_request.url IS NOT NULL THEN
               array_to_string(list_transform(string_split(
                 CASE WHEN regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                      ELSE regexp_extract(http_request.url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) END, '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                           THEN '{id}' ELSE s END), '/') END AS path
      FROM su_e WHERE http_request IS NOT NULL),
su_p AS (SELECT service_name, hour, path, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors FROM su_x GROUP BY ALL),
su_c AS (SELECT DISTINCT 'endpoint_failures' AS alert_type, service_name, hour + INTERVAL 1 HOUR AS t
      FROM su_p WHERE requests >= 3 AND errors >= requests * 0.5),
su_o AS (SELECT *, row_number() OVER (PARTITION BY alert_type, service_name ORDER BY t) AS n FROM su_c),
su_fold AS (
  SELECT alert_type, service_name, n, t, t AS last_fired, true AS fired FROM su_o WHERE n = 1
  UNION ALL
  SELECT su_o.alert_type, su_o.service_name, su_o.n, su_o.t,
         CASE WHEN su_o.t - f.last_fired >= INTERVAL 4 HOUR THEN su_o.t ELSE f.last_fired END,
         su_o.t - f.last_fired >= INTERVAL 4 HOUR
  FROM su_fold f JOIN su_o ON su_o.alert_type = f.alert_type AND su_o.service_name = f.service_name AND su_o.n = f.n + 1),
su_det AS (SELECT alert_type, 'warn' AS severity, service_name AS subject, fired_at, CAST(NULL AS VARCHAR) AS provider FROM (SELECT alert_type, service_name, t AS fired_at FROM su_fold WHERE fired)),
alerts AS (SELECT * FROM ia_det
UNION ALL
SELECT * FROM er_det
UNION ALL
SELECT * FROM jd_det
UNION ALL
SELECT * FROM hp_det
UNION ALL
SELECT * FROM jp_det
UNION ALL
SELECT * FROM sf_det
UNION ALL
SELECT * FROM ef_det
UNION ALL
SELECT * FROM ad_det
UNION ALL
SELECT * FROM bb_det
UNION ALL
SELECT * FROM su_det)
SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 1 WHEN 'warn' THEN 2 WHEN 'info' THEN 3 ELSE 4 END,
                                        fired_at DESC, alert_type, subject) AS INTEGER) AS rank,
       alert_type, severity, subject, fired_at
FROM alerts
ORDER BY rank LIMIT 50
