-- Vendor cost payloads of several shapes as one daily cost table; the newest poll wins.
WITH ok AS (SELECT * FROM vendor_payloads WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
usage AS (
  SELECT provider, fetched_at, json_extract_string(li, '$.name') AS resource, TRY_CAST(json_extract_string(d, '$.date') AS DATE) AS day,
         TRY_CAST(json_extract(li, '$.cost.amount') AS DOUBLE) AS amount, false AS credit
  FROM (SELECT provider, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS d FROM ok WHERE format = 'usage_cost') a,
       LATERAL (SELECT unnest(CAST(json_extract(a.d, '$.line_items') AS JSON[])) AS li) b),
invoice AS (
  SELECT provider, fetched_at, json_extract_string(r, '$.service') AS resource, TRY_CAST(json_extract_string(r, '$.day') AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(r, '$.amount'), ',', '') AS DOUBLE) AS amount, false AS credit
  FROM (SELECT provider, fetched_at, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM ok WHERE format = 'invoice_lines')),
credit AS (
  SELECT provider, fetched_at, '*' AS resource, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
         TRY_CAST(json_extract_string(body, '$.credits_used_today') AS DOUBLE) AS amount, true AS credit
  FROM ok WHERE format = 'credit_balance'),
rows_ AS (SELECT * FROM usage UNION ALL SELECT * FROM invoice UNION ALL SELECT * FROM credit),
kept AS (SELECT * FROM rows_ WHERE amount IS NOT NULL AND day IS NOT NULL AND resource IS NOT NULL AND (credit OR amount > 0)),
vendor AS (SELECT provider AS source, resource, day, arg_max(amount, (fetched_at, amount)) AS cost_usd FROM kept GROUP BY ALL)
SELECT source, resource, day, cost_usd FROM vendor
