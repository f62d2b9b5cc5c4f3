-- Next lifecycle of every tracked segment value from the last year of live rows.
WITH l AS (
  SELECT *, CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS ets FROM sales_cdc WHERE _peerdb_is_deleted = 0),
seen AS (
  SELECT DISTINCT 'sales_cdc' AS table_name, x.variable, x.value FROM l,
    LATERAL (VALUES ('platform', platform), ('region', region), ('brand', brand), ('category', category), ('sku', sku)) x(variable, value)
  WHERE ets > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 365 DAY AND ets <= TIMESTAMP '2026-07-01 00:00:00' AND x.value IS NOT NULL AND length(x.value) <= 64
  UNION
  SELECT 'order_cdc', x.variable, x.value FROM order_cdc,
    LATERAL (VALUES ('platform', platform), ('customer_ref', customer_ref), ('status', status), ('currency', currency)) x(variable, value)
  WHERE _peerdb_is_deleted = 0 AND order_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 365 DAY AND order_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND x.value IS NOT NULL AND length(x.value) <= 64),
tracked AS (SELECT DISTINCT table_name, variable FROM segment_state),
s AS (SELECT s.* FROM seen s JOIN tracked USING (table_name, variable)),
j AS (SELECT coalesce(p.table_name, s.table_name) AS table_name, coalesce(p.variable, s.variable) AS variable, coalesce(p.value, s.value) AS value,
             s.value IS NOT NULL AS is_seen, p.first_seen, p.last_seen, p.lifecycle, p.retired_at, p.expected_cadence_weeks
      FROM segment_state p FULL OUTER JOIN s ON p.table_name = s.table_name AND p.variable = s.variable AND p.value = s.value)
SELECT table_name, variable, value,
       CASE WHEN is_seen THEN coalesce(first_seen AT TIME ZONE 'UTC', TIMESTAMP '2026-07-01 00:00:00') ELSE first_seen AT TIME ZONE 'UTC' END AS first_seen,
       CASE WHEN is_seen THEN TIMESTAMP '2026-07-01 00:00:00' ELSE last_seen AT TIME ZONE 'UTC' END AS last_seen,
       CASE WHEN is_seen THEN 'active' ELSE 'retired' END AS lifecycle,
       CASE WHEN is_seen THEN NULL WHEN lifecycle = 'retired' THEN coalesce(retired_at AT TIME ZONE 'UTC', TIMESTAMP '2026-07-01 00:00:00')
            ELSE TIMESTAMP '2026-07-01 00:00:00' END AS retired_at,
       expected_cadence_weeks
FROM j
