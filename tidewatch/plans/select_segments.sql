-- Up to three segment columns per monitored table by business priority and exact cardinality.
WITH latest AS (SELECT DISTINCT ON (database_name, table_name, name) database_name, table_name, name, type
                FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns)
                ORDER BY database_name, table_name, name, position),
b AS (SELECT *, lower(name) AS n,
             regexp_replace(regexp_replace(type, '^(?:Nullable|LowCardinality)\((.*)\)$', '\1'), '^(?:Nullable|LowCardinality)\((.*)\)$', '\1') AS bt
      FROM latest),
f AS (SELECT database_name, table_name, name, type,
             starts_with(n, '_peerdb') OR starts_with(n, '_sign') OR starts_with(n, '_ver') OR starts_with(n, '__') AS technical,
             starts_with(bt, 'Date') OR regexp_matches(n, 'date|time|day|month|period') AS date_candidate,
             n = 'id' OR ends_with(n, '_id') OR ends_with(n, '_no') OR ends_with(n, 'entryno') OR starts_with(n, 'doc_') AS identifier,
             regexp_matches(n, '(campaign|ad[ _]group|keyword|search[ _]term|portfolio|journey|report[ _]name|creative)|((^|_)(sku|asin|mat|listing|merchant)(_(code|id|no))?$)') AS entity,
             contains(n, 'categor') AS category,
             regexp_matches(bt, '^(Int|UInt|Float|Decimal)') OR regexp_matches(n, 'sales|mrp|amount|revenue|value|price|qty|quantity|net|gross|disc|tax|margin|total|cost|gmv') AS numericish
      FROM b),
seg AS (SELECT database_name, table_name, name FROM (
  SELECT database_name, table_name, name,
         contains(type, 'String') AND NOT (technical OR (NOT technical AND numericish) OR date_candidate OR identifier OR entity OR category) AS segment
  FROM f) WHERE segment),
pos AS (SELECT DISTINCT ON (database_name, table_name, name) database_name, table_name, name, position
        FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns) ORDER BY database_name, table_name, name, position),
vals AS (
  SELECT 'mirror' AS database_name, 'sales_cdc' AS table_name, x.name, x.value FROM sales_cdc,
    LATERAL (VALUES ('sales_date', sales_date), ('platform', platform), ('region', region), ('brand', brand), ('category', category),
                    ('sku', sku), ('net_sales', net_sales)) x(name, value)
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
  SELECT 'mirror', 'order_cdc', x.name, x.value FROM order_cdc,
    LATERAL (VALUES ('platform', platform), ('customer_ref', customer_ref), ('status', status), ('currency', currency)) x(name, value)
  WHERE _peerdb_is_deleted = 0 AND order_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 365 DAY AND order_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
card AS (SELECT database_name, table_name, name, count(DISTINCT value) AS n_distinct FROM vals WHERE value IS NOT NULL GROUP BY ALL),
c AS (
  SELECT s.database_name, s.table_name, s.name, p.position, cd.n_distinct,
         CASE WHEN list_position(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'],
                   list_filter(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'], lambda w: contains(lower(s.name), w))[1]) > 0
              THEN list_position(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'],
                   list_filter(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'], lambda w: contains(lower(s.name), w))[1]) - 1
              WHEN regexp_matches(lower(s.name), 'type|status|flag|is_|mmm') THEN 90 ELSE 50 END AS rank_key
  FROM seg s JOIN pos p USING (database_name, table_name, name) JOIN card cd USING (database_name, table_name, name)
  WHERE cd.n_distinct BETWEEN 3 AND 65),
k AS (SELECT *, bool_or(rank_key < 90) OVER (PARTITION BY database_name, table_name) AS has_regular FROM c),
chosen AS (SELECT *, row_number() OVER (PARTITION BY database_name, table_name ORDER BY rank_key, position, name) AS rank
           FROM k WHERE rank_key < 90 OR NOT has_regular)
SELECT table_name, CAST(rank AS INTEGER) AS rank, name AS column_name, n_distinct FROM chosen WHERE rank <= 3
