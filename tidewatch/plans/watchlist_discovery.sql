-- Non-empty monitorable tables of the latest listing that carry the sync column.
WITH latest AS (SELECT DISTINCT * FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns)),
f AS (SELECT * FROM latest
      WHERE lower(database_name) NOT IN ('system', 'default', 'information_schema') AND NOT starts_with(lower(database_name), 'staging')
        AND table_name NOT LIKE '%\_raw\_%' ESCAPE '\' AND table_name NOT LIKE '%\_backup\_2%' ESCAPE '\'
        AND engine NOT IN ('MaterializedView', 'LiveView', 'WindowView', 'View'))
SELECT database_name, table_name, '_peerdb_synced_at' AS freshness_column, 1560 AS expected_cadence_minutes, true AS active, true AS auto_discovered
FROM f GROUP BY database_name, table_name
HAVING bool_or(name = '_peerdb_synced_at') AND max(total_rows) > 0
