-- Rows split over each segment column against the table's current live total.
WITH w AS (SELECT order_id, line_no, max(_peerdb_version) AS v FROM sales_cdc GROUP BY ALL),
cur AS (
  SELECT s.* FROM sales_cdc s JOIN w ON s.order_id = w.order_id AND s.line_no = w.line_no AND s._peerdb_version = w.v
  WHERE NOT EXISTS (SELECT 1 FROM sales_cdc d WHERE d.order_id = w.order_id AND d.line_no = w.line_no AND d._peerdb_version = w.v AND d._peerdb_is_deleted = 1)),
one AS (SELECT DISTINCT ON (order_id, line_no) * FROM cur ORDER BY order_id, line_no, platform DESC NULLS LAST, region DESC NULLS LAST, brand DESC NULLS LAST),
t AS (SELECT count(*) AS table_total,
             count(*) FILTER (WHERE trim(platform) <> '') AS platform,
             count(*) FILTER (WHERE trim(brand) <> '') AS brand,
             count(*) FILTER (WHERE trim(region) <> '') AS region FROM one),
u AS (SELECT 'platform' AS variable, platform AS segment_total, table_total FROM t
      UNION ALL SELECT 'brand', brand, table_total FROM t
      UNION ALL SELECT 'region', region, table_total FROM t)
SELECT variable, segment_total, table_total,
       abs(segment_total - table_total) * 100.0 / greatest(table_total, 1) AS diff_pct,
       CASE WHEN abs(segment_total - table_total) * 100.0 / greatest(table_total, 1) <= 1 THEN 'ok' ELSE 'warn' END AS status
FROM u
