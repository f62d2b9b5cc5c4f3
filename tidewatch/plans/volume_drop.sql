-- Row-count drop per table between the two latest listings.
WITH snaps AS (SELECT DISTINCT snapshot_at FROM warehouse_columns),
r AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at DESC) AS rk FROM snaps),
cur AS (SELECT database_name, table_name, max(total_rows) AS current FROM warehouse_columns
        WHERE snapshot_at = (SELECT snapshot_at FROM r WHERE rk = 1) AND total_rows IS NOT NULL GROUP BY ALL),
prev AS (SELECT database_name, table_name, max(total_rows) AS previous FROM warehouse_columns
         WHERE snapshot_at = (SELECT snapshot_at FROM r WHERE rk = 2) GROUP BY ALL),
j AS (SELECT cur.database_name, cur.table_name, previous, current,
             CASE WHEN previous > 0 AND current <= previous THEN (previous - current) * 100.0 / previous END AS drop_pct
      FROM cur LEFT JOIN prev USING (database_name, table_name))
SELECT database_name, table_name, previous, current, drop_pct,
       CASE WHEN drop_pct >= 30 THEN 'fail' WHEN drop_pct >= 5 THEN 'warn' ELSE 'ok' END AS status
FROM j
