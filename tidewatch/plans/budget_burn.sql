-- Resources whose month-to-date projection on the last day reaches 70 or 90 percent of budget.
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
vendor AS (SELECT provider AS source, resource, day, arg_max(amount, (fetched_at, amount)) AS cost_usd FROM kept GROUP BY ALL),
bill AS (SELECT DISTINCT * FROM billing_export WHERE cost > 0 AND currency_conversion_rate <> 0),
cloud AS (SELECT 'cloud' AS source, service.description AS resource, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day,
                 sum(cost / currency_conversion_rate) AS cost_usd FROM bill GROUP BY ALL),
daily AS (SELECT * FROM cloud UNION ALL SELECT * FROM vendor),
budgets AS (SELECT * FROM (VALUES ('cloud', '*', 5000.0), ('cloud', 'Model API', 500.0), ('acme_llm', '*', 300.0),
                                  ('scraperhub', '*', 200.0), ('mailrelay', '*', 0.0)) b(source, resource, budget_usd)),
proj0 AS (
  SELECT d.*, CASE WHEN coalesce(e.budget_usd, 0) <> 0 THEN e.budget_usd ELSE s.budget_usd END AS budget_usd,
         sum(d.cost_usd) OVER (PARTITION BY d.source, d.resource, date_trunc('month', d.day) ORDER BY d.day
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_cost
  FROM daily d LEFT JOIN budgets e ON e.source = d.source AND e.resource = d.resource
               LEFT JOIN budgets s ON s.source = d.source AND s.resource = '*'),
proj AS (
  SELECT source, resource, day, cost_usd, budget_usd, mtd_cost,
         CASE WHEN coalesce(budget_usd, 0) <> 0 THEN round(cost_usd * day(last_day(day)) * 100 / (day(day) * budget_usd) + 1e-9, 2) END AS pct_as_coded,
         CASE WHEN coalesce(budget_usd, 0) <> 0 THEN round(mtd_cost * day(last_day(day)) * 100 / (day(day) * budget_usd) + 1e-9, 2) END AS pct_mtd
  FROM proj0)
SELECT source, resource, pct_mtd, 'budget_burn' AS alert_type, CASE WHEN pct_mtd >= 90 THEN 'critical' ELSE 'warn' END AS severity
FROM proj WHERE day = DATE '2026-06-30' AND pct_mtd >= 70
