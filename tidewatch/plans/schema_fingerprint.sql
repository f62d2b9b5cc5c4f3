-- SHA-256 of each table's sorted name:type pairs per listing snapshot.
WITH p AS (SELECT DISTINCT snapshot_at, database_name, table_name, name, type FROM warehouse_columns)
SELECT snapshot_at AT TIME ZONE 'UTC' AS snapshot_at, database_name, table_name,
       sha256(string_agg(name || ':' || type, ';' ORDER BY name COLLATE "C", type COLLATE "C")) AS structure_hash
FROM p GROUP BY ALL
