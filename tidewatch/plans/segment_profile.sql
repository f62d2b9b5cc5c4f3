-- Exact distinct counts of text columns on recent live rows, with top values of segment-sized columns.
WITH r AS (
  SELECT 'sales_cdc' AS table_name, x.column_name, x.value FROM sales_cdc,
    LATERAL (VALUES ('platform', platform), ('region', region), ('brand', brand), ('category', category), ('sku', sku)) x(column_name, value)
  WHERE _peerdb_is_deleted = 0 AND (CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END) > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 365 DAY AND (CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END) <= TIMESTAMP '2026-07-01 00:00:00'
  UNION ALL
  SELECT 'order_cdc', x.column_name, x.value FROM order_cdc,
    LATERAL (VALUES ('platform', platform), ('customer_ref', customer_ref), ('status', status), ('currency', currency)) x(column_name, value)
  WHERE _peerdb_is_deleted = 0 AND order_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 365 DAY AND order_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM r WHERE value IS NOT NULL GROUP BY ALL),
k AS (SELECT table_name, column_name, count(*) AS n_distinct FROM c GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value COLLATE "C") AS rk FROM c)
SELECT k.table_name, k.column_name, k.n_distinct,
       CASE WHEN k.n_distinct BETWEEN 3 AND 65 THEN
         (SELECT list(substring(t.value, 1, 64) ORDER BY t.rk) FROM t WHERE t.table_name = k.table_name AND t.column_name = k.column_name AND t.rk <= 8)
       END AS top_values
FROM k
