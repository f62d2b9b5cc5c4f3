-- Name-rule source type of every listed table; the first matching rule wins.
WITH t AS (SELECT DISTINCT database_name, table_name, lower(table_name) AS t FROM warehouse_columns)
SELECT database_name, table_name,
       CASE WHEN starts_with(table_name, 'BC_') OR contains(t, 'salesinvoice') OR lower(database_name) = 'finance_data' THEN 'erp'
            WHEN contains(t, 'meta_insight') OR contains(t, 'google_ads') OR contains(t, 'performance_marketing') THEN 'perf_marketing'
            WHEN contains(t, 'ga4') OR contains(t, 'shopflo') OR contains(t, 'web_analytics') OR contains(t, 'scraper') THEN 'web_analytics'
            WHEN ends_with(t, '_reference') OR ends_with(t, '_lookup') OR contains(t, 'pincode') THEN 'reference'
            WHEN contains(t, 'order') OR contains(t, 'inventory') OR contains(t, 'product') THEN 'sales_channel'
       END AS source_type
FROM t
