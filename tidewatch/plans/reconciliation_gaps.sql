-- Order headers against the sum of their lines, per day and platform.
WITH s AS (SELECT order_id, line_no, _peerdb_version AS v, _peerdb_is_deleted AS d,
       CASE WHEN regexp_full_match(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(30, 6)) END AS amount FROM sales_cdc),
st AS (SELECT *, max(v) OVER (PARTITION BY order_id, line_no) AS top FROM s),
l AS (SELECT order_id, line_no, max(amount) AS amount FROM st WHERE v = top GROUP BY ALL HAVING max(d) = 0),
ls AS (SELECT order_id, round(coalesce(sum(amount), 0), 2) AS line FROM l GROUP BY order_id),
ot AS (SELECT *, max(_peerdb_version) OVER (PARTITION BY order_id) AS top,
              CASE WHEN NOT isnan(order_total) THEN CAST(order_total AS DECIMAL(30, 2)) END AS amount FROM order_cdc),
oc AS (SELECT *, max(_peerdb_is_deleted) OVER (PARTITION BY order_id) AS gone,
              row_number() OVER (PARTITION BY order_id ORDER BY amount DESC NULLS LAST, order_ts DESC NULLS LAST, platform DESC NULLS LAST) AS n
       FROM ot WHERE _peerdb_version = top),
o AS (SELECT order_id, coalesce(amount, 0) AS header, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS day, platform FROM oc WHERE n = 1 AND gone = 0),
j AS (SELECT day, platform, coalesce(header, 0) AS header, coalesce(line, 0) AS line FROM o FULL JOIN ls ON o.order_id IS NOT DISTINCT FROM ls.order_id)
SELECT day, platform, count(*) AS orders, CAST(sum(header) AS DOUBLE) AS header_total, CAST(sum(line) AS DOUBLE) AS line_total,
       CAST(sum(line) - sum(header) AS DOUBLE) AS gap, count(*) FILTER (header <> line) AS mismatched_orders
FROM j GROUP BY day, platform
