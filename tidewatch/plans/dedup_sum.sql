-- Exact totals of the measure over current live rows and over all live rows.
WITH s AS (
  SELECT 'sales_cdc' AS table_name, order_id, line_no AS k2, _peerdb_version AS v, _peerdb_is_deleted AS d,
         CASE WHEN regexp_full_match(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38, 6)) END AS m
  FROM sales_cdc
  UNION ALL
  SELECT 'order_cdc', order_id, NULL, _peerdb_version, _peerdb_is_deleted, CAST(order_total AS DECIMAL(38, 6)) FROM order_cdc
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, order_id, k2 ORDER BY v DESC, d DESC, m DESC NULLS LAST) AS rn FROM s
)
SELECT table_name, 'full' AS spec, CAST(coalesce(sum(m) FILTER (WHERE rn = 1 AND d = 0), 0) AS DOUBLE) AS total
FROM ranked GROUP BY table_name
UNION ALL
SELECT table_name, 'none', CAST(coalesce(sum(m) FILTER (WHERE d = 0), 0) AS DOUBLE) FROM s GROUP BY table_name
