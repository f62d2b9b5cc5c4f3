-- Sales line orders against order headers: count comparison and real orphans.
WITH sw AS (SELECT order_id, line_no, max(_peerdb_version) AS v FROM sales_cdc GROUP BY ALL),
sl AS (SELECT DISTINCT sw.order_id FROM sw WHERE NOT EXISTS (
        SELECT 1 FROM sales_cdc s WHERE s.order_id = sw.order_id AND s.line_no = sw.line_no AND s._peerdb_version = sw.v AND s._peerdb_is_deleted = 1)),
ow AS (SELECT order_id, max(_peerdb_version) AS v FROM order_cdc GROUP BY ALL),
oh AS (SELECT ow.order_id FROM ow WHERE NOT EXISTS (
        SELECT 1 FROM order_cdc o WHERE o.order_id = ow.order_id AND o._peerdb_version = ow.v AND o._peerdb_is_deleted = 1)),
orph AS (SELECT order_id FROM sl WHERE order_id NOT IN (SELECT order_id FROM oh)),
c AS (SELECT (SELECT count(*) FROM sl) AS a, (SELECT count(*) FROM oh) AS b)
SELECT a, b,
       CASE WHEN b = 0 THEN 0.0 ELSE greatest(0.0, (a - b) * 100.0 / b) END AS count_diff_pct,
       CASE WHEN a <= b THEN 'ok' ELSE 'warn' END AS count_status,
       (SELECT count(*) FROM orph) AS orphans,
       CASE WHEN (SELECT count(*) FROM orph) = 0 THEN 'ok' ELSE 'warn' END AS orphan_status,
       coalesce((SELECT list(order_id ORDER BY order_id) FROM (SELECT order_id FROM orph ORDER BY order_id LIMIT 20)), []) AS sample_orphans
FROM c
