-- Target type and name of each scheduler job and its last attempt.
SELECT scheduler_name,
       CASE WHEN http_uri IS NOT NULL THEN CASE WHEN regexp_matches(http_uri, '/jobs/[^/:?#]+:run$') THEN 'cloud_run_job' ELSE 'http' END
            WHEN pubsub_topic IS NOT NULL THEN 'pubsub' WHEN app_engine_uri IS NOT NULL THEN 'app_engine' END AS target_type,
       CASE WHEN http_uri IS NOT NULL THEN nullif(regexp_extract(http_uri, '/jobs/([^/:?#]+):run$', 1), '')
            WHEN pubsub_topic IS NOT NULL THEN regexp_extract(pubsub_topic, '([^/]*)$', 1) END AS target_name,
       CASE WHEN last_attempt_at IS NULL THEN 'never run' WHEN status_code = 0 THEN 'ok'
            ELSE 'error (code ' || status_code || ')' END AS last_attempt
FROM job_schedules
