-- Usability of each vendor account at each balance or key probe.
WITH p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM vendor_payloads WHERE format IN ('credit_balance', 'key_probe')),
x AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(body, '$.error.type') END AS err,
             CASE WHEN is_obj THEN TRY_CAST(json_extract_string(body, '$.balance') AS DOUBLE) END AS bal,
             CASE WHEN is_obj THEN json_extract_string(body, '$.currency') END AS cur FROM p),
r AS (SELECT *, CASE WHEN http_status <> 200 THEN 'http ' || http_status WHEN NOT is_obj THEN 'unparseable'
                     WHEN err = 'invalid_api_key' THEN 'rejected key' WHEN err IS NOT NULL THEN 'api error: ' || err
                     WHEN bal <= 0 THEN 'balance <= 0' END AS reason FROM x)
SELECT provider, fetched_at AT TIME ZONE 'UTC' AS polled_at,
       CASE WHEN reason IS NOT NULL THEN 'major_outage' ELSE 'operational' END AS overall_status, reason,
       CASE WHEN http_status = 200 AND is_obj AND bal IS NOT NULL THEN 'balance ' || printf('%.2f', bal) || ' ' || coalesce(cur, '') END AS note
FROM r
