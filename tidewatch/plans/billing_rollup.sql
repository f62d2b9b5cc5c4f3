-- Daily USD cost, usage and unit per billed service.
WITH b AS (SELECT DISTINCT * FROM billing_export WHERE cost > 0 AND currency_conversion_rate <> 0)
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day, service.description AS service,
       sum(cost / currency_conversion_rate) AS cost_usd, sum(usage.amount) AS usage_amount, max(usage.unit) AS unit
FROM b GROUP BY ALL
