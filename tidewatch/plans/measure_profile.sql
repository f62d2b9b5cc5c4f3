-- Sum, range, mean, negatives and non-null count of each table's measure.
WITH m AS (
  SELECT 'sales_cdc' AS table_name, 'net_sales' AS column_name,
         CASE WHEN regexp_full_match(trim(net_sales), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(net_sales) AS DECIMAL(38, 6)) END AS v
  FROM sales_cdc
  UNION ALL SELECT 'order_cdc', 'order_total', CAST(order_total AS DECIMAL(38, 6)) FROM order_cdc)
SELECT table_name, column_name, CAST(round(sum(v), 2) AS DOUBLE) AS total, CAST(round(min(v), 2) AS DOUBLE) AS min_value,
       CAST(round(max(v), 2) AS DOUBLE) AS max_value, CAST(round(avg(v), 4) AS DOUBLE) AS mean_value,
       count(*) FILTER (WHERE v < 0) AS negatives, count(v) AS non_null
FROM m GROUP BY ALL HAVING count(v) > 0
