-- Columns that differ between each listing and the one directly before it, for tables in both.
WITH c AS (SELECT snapshot_at, database_name, table_name, name, string_agg(DISTINCT type, ', ' ORDER BY type) AS type FROM warehouse_columns GROUP BY ALL),
s AS (SELECT snapshot_at AS later, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier FROM (SELECT DISTINCT snapshot_at FROM warehouse_columns)),
t AS (SELECT DISTINCT later, earlier, n.database_name, n.table_name FROM s JOIN c n ON n.snapshot_at = later
      JOIN c o ON o.snapshot_at = earlier AND o.database_name = n.database_name AND o.table_name = n.table_name),
names AS (SELECT DISTINCT t.*, c.name FROM t JOIN c ON c.snapshot_at IN (later, earlier) AND c.database_name = t.database_name AND c.table_name = t.table_name)
SELECT x.later AT TIME ZONE 'UTC' AS snapshot_at, x.database_name, x.table_name, x.name AS column_name,
       CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'retyped' END AS change, o.type AS old_type, n.type AS new_type
FROM names x
LEFT JOIN c o ON o.snapshot_at = x.earlier AND o.database_name = x.database_name AND o.table_name = x.table_name AND o.name = x.name
LEFT JOIN c n ON n.snapshot_at = x.later AND n.database_name = x.database_name AND n.table_name = x.table_name AND n.name = x.name
WHERE o.type IS DISTINCT FROM n.type
