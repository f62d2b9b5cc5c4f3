-- Per tracked segment column: value counts, last seen and coverage verdict.
WITH obs AS (
  SELECT 'sales_cdc' AS table_name, v.variable, v.value FROM sales_cdc,
    LATERAL (VALUES ('platform', platform), ('region', region), ('brand', brand), ('category', category), ('sku', sku)) v(variable, value)
  WHERE _peerdb_is_deleted = 0 AND v.value IS NOT NULL
  UNION
  SELECT 'order_cdc', v.variable, v.value FROM order_cdc,
    LATERAL (VALUES ('platform', platform), ('customer_ref', customer_ref), ('status', status), ('currency', currency)) v(variable, value)
  WHERE _peerdb_is_deleted = 0 AND v.value IS NOT NULL),
act AS (SELECT DISTINCT table_name, variable, value FROM segment_state WHERE lifecycle = 'active'),
miss AS (SELECT a.* FROM act a WHERE NOT EXISTS (
          SELECT 1 FROM obs o WHERE o.table_name = a.table_name AND o.variable = a.variable AND o.value = a.value)),
c AS (SELECT table_name, variable, CAST(count(*) FILTER (WHERE lifecycle = 'active') AS INTEGER) AS active,
             CAST(count(*) FILTER (WHERE lifecycle = 'retired') AS INTEGER) AS retired, max(last_seen) AT TIME ZONE 'UTC' AS last_seen
      FROM segment_state GROUP BY ALL),
e AS (SELECT table_name, variable, count(*) AS expected FROM act GROUP BY ALL),
m AS (SELECT table_name, variable, count(*) AS missing, list(value ORDER BY value COLLATE "C") AS vals FROM miss GROUP BY ALL)
SELECT c.table_name, c.variable, active, retired, last_seen,
       CASE WHEN coalesce(missing, 0) >= greatest(3, coalesce(expected, 0) // 2) THEN 'fail'
            WHEN coalesce(missing, 0) >= 1 THEN 'warn' ELSE 'ok' END AS status,
       CAST(coalesce(missing, 0) AS INTEGER) AS missing, coalesce(vals[1:50], []) AS missing_values
FROM c LEFT JOIN e USING (table_name, variable) LEFT JOIN m USING (table_name, variable)
