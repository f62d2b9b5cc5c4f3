-- Deduplicated sales total against deduplicated order total under each rule.
WITH s AS (
  SELECT order_id, line_no, _peerdb_version AS v, _peerdb_is_deleted AS d,
         CASE WHEN regexp_full_match(trim(net_sales), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(net_sales) AS DECIMAL(38, 6)) END AS m
  FROM sales_cdc),
sr AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY v DESC, d DESC, m DESC NULLS LAST) AS rn FROM s),
o AS (SELECT order_id, _peerdb_version AS v, _peerdb_is_deleted AS d, CAST(order_total AS DECIMAL(38, 6)) AS m FROM order_cdc),
orr AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, d DESC, m DESC NULLS LAST) AS rn FROM o),
t AS (SELECT CAST(coalesce((SELECT sum(m) FROM sr WHERE rn = 1 AND d = 0), 0) AS DOUBLE) AS a,
             CAST(coalesce((SELECT sum(m) FROM orr WHERE rn = 1 AND d = 0), 0) AS DOUBLE) AS b),
r AS (SELECT * FROM (VALUES ('amount_observe', 5.0, 'observe'), ('amount_active', 1.0, 'active')) x(rule_id, tol, mode))
SELECT rule_id, a, b, abs(a - b) * 100.0 / greatest(b, 1) AS diff_pct,
       CASE WHEN abs(a - b) * 100.0 / greatest(b, 1) <= tol THEN 'ok' WHEN mode = 'active' THEN 'fail' ELSE 'warn' END AS status
FROM r, t
