-- Daily USD cost per billing project and service, with credits.
WITH b AS (SELECT DISTINCT * FROM billing_export WHERE currency_conversion_rate <> 0),
r AS (SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS day, project.id AS project_id, service.description AS service,
             coalesce(cost, 0) / currency_conversion_rate AS c,
             coalesce(list_sum(list_transform(credits, lambda x: x.amount)), 0) / currency_conversion_rate AS k
      FROM b)
SELECT day, project_id, service, sum(c) AS cost_usd, sum(k) AS credits_usd, sum(c) + sum(k) AS net_usd FROM r GROUP BY day, project_id, service
