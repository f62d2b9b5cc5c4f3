-- Row counts under the full CDC spec, key only, and no deduplication.
WITH s AS (
  SELECT 'sales_cdc' AS table_name, order_id, line_no AS k2, _peerdb_version AS v, _peerdb_is_deleted AS d FROM sales_cdc
  UNION ALL
  SELECT 'order_cdc', order_id, NULL, _peerdb_version, _peerdb_is_deleted FROM order_cdc
),
top AS (
  SELECT table_name, order_id, k2, max(v) AS v FROM s GROUP BY ALL
),
winner AS (
  SELECT s.table_name, s.order_id, s.k2, max(s.d) AS d
  FROM s JOIN top ON s.table_name = top.table_name AND s.order_id = top.order_id
                 AND s.k2 IS NOT DISTINCT FROM top.k2 AND s.v = top.v
  GROUP BY ALL
)
SELECT table_name, 'full' AS spec, count(*) FILTER (WHERE d = 0) AS row_count FROM winner GROUP BY table_name
UNION ALL
SELECT table_name, 'key_only', count(*) FROM top GROUP BY table_name
UNION ALL
SELECT table_name, 'none', count(*) FILTER (WHERE d = 0) FROM s GROUP BY table_name
