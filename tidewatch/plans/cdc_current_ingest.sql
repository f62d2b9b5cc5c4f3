-- Current live sales rows per key: the highest version unless a delete ties it, replays once.
WITH s AS (SELECT DISTINCT * FROM sales_cdc
           WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND _peerdb_version IS NOT NULL AND _peerdb_synced_at IS NOT NULL
             AND _peerdb_is_deleted IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no
        ORDER BY _peerdb_version DESC, _peerdb_is_deleted DESC, sales_date DESC NULLS LAST, platform DESC NULLS LAST,
                 region DESC NULLS LAST, brand DESC NULLS LAST, category DESC NULLS LAST, sku DESC NULLS LAST,
                 net_sales DESC NULLS LAST, _peerdb_synced_at DESC NULLS LAST) AS rn FROM s)
SELECT order_id, line_no, sales_date, platform, region, brand, category, sku, net_sales, _peerdb_version,
       _peerdb_synced_at AT TIME ZONE 'UTC' AS _peerdb_synced_at
FROM r WHERE rn = 1 AND _peerdb_is_deleted = 0
