-- Fingerprint of each table in the latest listing against the previous listing.
WITH r AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at DESC) AS rk FROM (SELECT DISTINCT snapshot_at FROM warehouse_columns)),
p AS (SELECT DISTINCT snapshot_at, database_name, table_name, name, type FROM warehouse_columns),
fp AS (SELECT snapshot_at, database_name, table_name,
              sha256(string_agg(name || ':' || type, ';' ORDER BY name COLLATE "C", type COLLATE "C")) AS h FROM p GROUP BY ALL),
n AS (SELECT database_name, table_name, h AS new_hash FROM fp JOIN r USING (snapshot_at) WHERE rk = 1),
o AS (SELECT database_name, table_name, h AS old_hash FROM fp JOIN r USING (snapshot_at) WHERE rk = 2)
SELECT database_name, table_name, old_hash, new_hash,
       CASE WHEN old_hash IS NOT NULL AND old_hash <> new_hash THEN 'warn' ELSE 'ok' END AS status
FROM n LEFT JOIN o USING (database_name, table_name)
