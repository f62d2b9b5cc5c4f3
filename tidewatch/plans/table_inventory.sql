-- Monitorable tables of the latest listing with their ordered columns.
WITH latest AS (SELECT DISTINCT * FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns)),
f AS (SELECT * FROM latest
      WHERE lower(database_name) NOT IN ('system', 'default', 'information_schema') AND NOT starts_with(lower(database_name), 'staging')
        AND table_name NOT LIKE '%\_raw\_%' ESCAPE '\' AND table_name NOT LIKE '%\_backup\_2%' ESCAPE '\'
        AND engine NOT IN ('MaterializedView', 'LiveView', 'WindowView'))
SELECT database_name, table_name, max(engine) AS engine, max(total_rows) AS total_rows, max(sorting_key) AS sorting_key,
       max(engine) = 'View' AS is_view, CAST(count(DISTINCT (position, name, type)) AS INTEGER) AS n_columns,
       list(name || ':' || type ORDER BY position, name COLLATE "C", type COLLATE "C") AS columns
FROM (SELECT DISTINCT database_name, table_name, engine, total_rows, sorting_key, position, name, type FROM f) g
GROUP BY ALL
