-- Physical rows, last replication time and tombstones per CDC table.
SELECT 'sales_cdc' AS table_name, count(*) AS physical_rows, max(_peerdb_synced_at) AT TIME ZONE 'UTC' AS last_write_at,
       count(*) FILTER (WHERE _peerdb_is_deleted = 1) AS tombstones FROM sales_cdc
UNION ALL
SELECT 'order_cdc', count(*), max(_peerdb_synced_at) AT TIME ZONE 'UTC', count(*) FILTER (WHERE _peerdb_is_deleted = 1) FROM order_cdc
