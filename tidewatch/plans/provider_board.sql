-- Latest known status of every vendor from status pages and account probes.
WITH p AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM vendor_payloads),
ind AS (
  SELECT provider, fetched_at, CAST(NULL AS VARCHAR) AS reason,
         CASE WHEN http_status = 200 AND coalesce(json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status.indicator') IS NOT NULL, false)
              THEN coalesce(CASE json_extract_string(j, '$.status.indicator') WHEN 'none' THEN 'operational' WHEN 'minor' THEN 'degraded'
                                 WHEN 'major' THEN 'partial_outage' WHEN 'critical' THEN 'major_outage' END, 'unknown')
              ELSE 'unknown' END AS overall_status,
         CASE WHEN http_status = 200 AND coalesce(json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status.indicator') IS NOT NULL, false)
              THEN coalesce((SELECT list(json_extract_string(c, '$.name'))
                             FROM (SELECT unnest(TRY_CAST(coalesce(json_extract(j, '$.components'), '[]') AS JSON[])) AS c) q
                             WHERE coalesce(json_extract_string(c, '$.status'), '') <> 'operational'), [])
              ELSE [] END AS affected_components
  FROM p WHERE format = 'status_indicator'),
feed AS (SELECT provider, fetched_at, http_status = 200 AND coalesce(json_type(j) = 'ARRAY', false) AS good, j FROM p WHERE format = 'incident_feed'),
inc AS (SELECT f.provider, f.fetched_at, i FROM feed f, LATERAL (SELECT unnest(TRY_CAST(f.j AS JSON[])) AS i) u
        WHERE f.good AND (json_extract(i, '$.end') IS NULL OR json_type(json_extract(i, '$.end')) = 'NULL')),
worst AS (SELECT provider, fetched_at, min(CASE json_extract_string(i, '$.severity') WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 END) AS w
          FROM inc GROUP BY ALL),
comps AS (SELECT provider, fetched_at, list(DISTINCT t ORDER BY t) AS c FROM (
            SELECT provider, fetched_at, json_extract_string(a, '$.title') AS t
            FROM inc, LATERAL (SELECT unnest(TRY_CAST(coalesce(json_extract(i, '$.affected_products'), '[]') AS JSON[])) AS a) v) z
          WHERE t IS NOT NULL GROUP BY ALL),
fo AS (SELECT f.provider, f.fetched_at, CAST(NULL AS VARCHAR) AS reason,
              CASE WHEN NOT f.good THEN 'unknown' WHEN w.w = 1 THEN 'major_outage' WHEN w.w = 2 THEN 'partial_outage' WHEN w.w = 3 THEN 'degraded'
                   ELSE 'operational' END AS overall_status,
              CASE WHEN NOT f.good THEN [] ELSE coalesce(c.c, []) END AS affected_components
       FROM feed f LEFT JOIN worst w ON w.provider = f.provider AND w.fetched_at = f.fetched_at
                   LEFT JOIN comps c ON c.provider = f.provider AND c.fetched_at = f.fetched_at),
probe AS (
  SELECT provider, fetched_at,
         CASE WHEN http_status <> 200 THEN 'http ' || http_status WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'unparseable'
              WHEN json_extract_string(j, '$.error.type') = 'invalid_api_key' THEN 'rejected key'
              WHEN json_extract_string(j, '$.error.type') IS NOT NULL THEN 'api error: ' || json_extract_string(j, '$.error.type')
              WHEN TRY_CAST(json_extract_string(j, '$.balance') AS DOUBLE) <= 0 THEN 'balance <= 0' END AS reason
  FROM p WHERE format IN ('credit_balance', 'key_probe')),
allp AS (SELECT provider, fetched_at, overall_status, affected_components, reason FROM ind
         UNION ALL SELECT provider, fetched_at, overall_status, affected_components, reason FROM fo
         UNION ALL SELECT provider, fetched_at, CASE WHEN reason IS NOT NULL THEN 'major_outage' ELSE 'operational' END, [], reason FROM probe),
r AS (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY fetched_at DESC,
             CASE overall_status WHEN 'major_outage' THEN 1 WHEN 'partial_outage' THEN 2 WHEN 'degraded' THEN 3 WHEN 'unknown' THEN 4 ELSE 5 END) AS rn
      FROM allp WHERE fetched_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT provider, overall_status, fetched_at AT TIME ZONE 'UTC' AS polled_at, affected_components, reason FROM r WHERE rn = 1
