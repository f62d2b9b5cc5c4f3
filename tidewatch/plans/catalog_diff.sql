-- new, changed, unchanged or dropped per table between the two latest listings.
WITH r AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at DESC) AS rk FROM (SELECT DISTINCT snapshot_at FROM warehouse_columns)),
p AS (SELECT DISTINCT snapshot_at, database_name, table_name, name, type FROM warehouse_columns),
fp AS (SELECT snapshot_at, database_name, table_name,
              sha256(string_agg(name || ':' || type, ';' ORDER BY name COLLATE "C", type COLLATE "C")) AS h FROM p GROUP BY ALL),
n AS (SELECT database_name, table_name, h AS new_hash FROM fp JOIN r USING (snapshot_at) WHERE rk = 1),
o AS (SELECT database_name, table_name, h AS old_hash FROM fp JOIN r USING (snapshot_at) WHERE rk = 2)
SELECT database_name, table_name,
       CASE WHEN old_hash IS NULL THEN 'new' WHEN new_hash IS NULL THEN 'dropped' WHEN old_hash <> new_hash THEN 'changed' ELSE 'unchanged' END AS change,
       old_hash, new_hash
FROM o FULL OUTER JOIN n USING (database_name, table_name)
