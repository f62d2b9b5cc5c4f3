-- Keys whose highest version is not a tombstone, with that version.
WITH s AS (
  SELECT 'sales_cdc' AS table_name, order_id, line_no, _peerdb_version AS v, _peerdb_is_deleted AS d FROM sales_cdc
  UNION ALL
  SELECT 'order_cdc', order_id, CAST(NULL AS INTEGER), _peerdb_version, _peerdb_is_deleted FROM order_cdc
),
w AS (SELECT table_name, order_id, line_no, max(v) AS v FROM s GROUP BY ALL)
SELECT w.table_name, w.order_id, w.line_no, w.v AS _peerdb_version
FROM w
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.table_name = w.table_name AND s.order_id = w.order_id
                  AND s.line_no IS NOT DISTINCT FROM w.line_no AND s.v = w.v AND s.d = 1)
