-- Live (non-tombstone) and total rows per stored platform value of the sales feed.
SELECT platform,
       count(*) FILTER (WHERE _peerdb_is_deleted = 0) AS live_rows,
       count(*) AS all_rows
FROM sales_cdc
GROUP BY platform
