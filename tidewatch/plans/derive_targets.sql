-- One monitor target per catalogued non-view table and per tracked segment column.
WITH a AS (SELECT DISTINCT * FROM annotations),
r AS (SELECT *, regexp_replace(regexp_replace(trim(payload, ' ' || chr(9) || chr(10) || chr(13)), '^```(json)?', ''), '```\s*$', '') AS t0 FROM a),
f AS (SELECT *, regexp_replace(regexp_extract(t0, '(?s)(\{.*\})', 1), ',(\s*[}\]])', '\1', 'g') AS fixed FROM r),
o AS (SELECT *, CASE WHEN annotator = 'adjudicator' THEN json_extract(TRY_CAST(fixed AS JSON), '$.answer') ELSE TRY_CAST(fixed AS JSON) END AS obj FROM f),
k AS (SELECT *, CASE WHEN json_type(obj) = 'OBJECT' THEN json_keys(obj) END AS keys FROM o),
e AS (
  SELECT database_name, table_name, annotator, annotated_at, obj, keys,
         list_filter([
           CASE WHEN keys IS NULL THEN 'unparseable' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'description') THEN 'missing:description' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'summary') THEN 'missing:summary' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'grain') THEN 'missing:grain' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'concept') THEN 'missing:concept' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'source_type') THEN 'missing:source_type' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'variables') THEN 'missing:variables' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'monitor_frequency_weeks') THEN 'missing:monitor_frequency_weeks' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'expected_cadence_weeks') THEN 'missing:expected_cadence_weeks' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'requires_dedup') THEN 'missing:requires_dedup' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'dedup_method') THEN 'missing:dedup_method' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'dedup_key') THEN 'missing:dedup_key' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'authority_confidence') THEN 'missing:authority_confidence' END,
           CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'is_static') THEN 'missing:is_static' END,
           CASE WHEN keys IS NOT NULL AND list_contains(keys, 'description')
                 AND coalesce(trim(json_extract_string(obj, '$.description.what_it_is')), '') = '' THEN 'empty:description.what_it_is' END,
           CASE WHEN keys IS NOT NULL AND list_contains(keys, 'description')
                 AND coalesce(trim(json_extract_string(obj, '$.description.purpose')), '') = '' THEN 'empty:description.purpose' END,
           CASE WHEN keys IS NOT NULL AND list_contains(keys, 'monitor_frequency_weeks')
                 AND NOT coalesce(TRY_CAST(json_extract_string(obj, '$.monitor_frequency_weeks') AS DOUBLE) BETWEEN 1 AND 4, false) THEN 'range:monitor_frequency_weeks' END,
           CASE WHEN keys IS NOT NULL AND list_contains(keys, 'expected_cadence_weeks')
                 AND NOT coalesce(TRY_CAST(json_extract_string(obj, '$.expected_cadence_weeks') AS DOUBLE) BETWEEN 0.001 AND 8, false) THEN 'range:expected_cadence_weeks' END
         ], lambda x: x IS NOT NULL) AS errs,
         lower(trim(json_extract_string(obj, '$.dedup_method'))) AS dm
  FROM k),
parsed AS (
  SELECT e.database_name, e.table_name, e.annotator, e.annotated_at, e.obj, len(e.errs) = 0 AS valid,
         CASE WHEN e.dm IN ('argmax', 'replacing') THEN 'argmax' WHEN e.dm = 'final' THEN 'final' ELSE 'none' END AS method,
         a.provider, a.payload
  FROM e JOIN a USING (database_name, table_name, annotator, annotated_at)),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY database_name, table_name, annotator ORDER BY annotated_at DESC, provider DESC, payload DESC) AS rn
  FROM parsed WHERE valid),
maker AS (SELECT * FROM latest WHERE annotator = 'maker' AND rn = 1),
checker AS (SELECT * FROM latest WHERE annotator = 'checker' AND rn = 1),
heur AS (SELECT DISTINCT database_name, table_name,
                CASE WHEN starts_with(table_name, 'BC_') OR contains(lower(table_name), 'salesinvoice') OR lower(database_name) = 'finance_data' THEN 'erp'
                     WHEN contains(lower(table_name), 'meta_insight') OR contains(lower(table_name), 'google_ads') OR contains(lower(table_name), 'performance_marketing') THEN 'perf_marketing'
                     WHEN contains(lower(table_name), 'ga4') OR contains(lower(table_name), 'shopflo') OR contains(lower(table_name), 'web_analytics') OR contains(lower(table_name), 'scraper') THEN 'web_analytics'
                     WHEN ends_with(lower(table_name), '_reference') OR ends_with(lower(table_name), '_lookup') OR contains(lower(table_name), 'pincode') THEN 'reference'
                     WHEN contains(lower(table_name), 'order') OR contains(lower(table_name), 'inventory') OR contains(lower(table_name), 'product') THEN 'sales_channel'
                END AS h FROM (SELECT database_name, table_name FROM maker UNION SELECT database_name, table_name FROM warehouse_columns)),
agree AS (
  SELECT m.database_name, m.table_name, c.obj IS NOT NULL AS has_checker,
         TRY_CAST(json_extract(m.obj, '$.authority_confidence') AS DOUBLE) AS confidence,
         c.obj IS NOT NULL AND (
           TRY_CAST(json_extract(m.obj, '$.requires_dedup') AS BOOLEAN) IS DISTINCT FROM TRY_CAST(json_extract(c.obj, '$.requires_dedup') AS BOOLEAN)
           OR (heur.h IS NULL AND
               (CASE WHEN json_extract_string(m.obj, '$.source_type') IN ('erp', 'finance', 'warehouse_ops') THEN 'erp' ELSE json_extract_string(m.obj, '$.source_type') END)
               IS DISTINCT FROM
               (CASE WHEN json_extract_string(c.obj, '$.source_type') IN ('erp', 'finance', 'warehouse_ops') THEN 'erp' ELSE json_extract_string(c.obj, '$.source_type') END))
         ) AS disagree
  FROM maker m LEFT JOIN checker c USING (database_name, table_name) LEFT JOIN heur USING (database_name, table_name)),
lst AS (SELECT DISTINCT * FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns)),
tbl AS (SELECT database_name, table_name, max(engine) AS engine, bool_or(name = '_peerdb_version') AS has_v, bool_or(name = '_peerdb_is_deleted') AS has_d
        FROM lst GROUP BY ALL),
cat0 AS (
  SELECT t.database_name, t.table_name, t.engine, m.method, m.obj,
         coalesce(TRY_CAST(json_extract(m.obj, '$.requires_dedup') AS BOOLEAN), false) OR contains(t.engine, 'Replacing') AS requires_dedup,
         coalesce(CAST(json_extract(m.obj, '$.dedup_key') AS VARCHAR[]), []) AS dedup_key,
         CASE WHEN t.has_v THEN '_peerdb_version' END AS version_col, CASE WHEN t.has_d THEN '_peerdb_is_deleted' END AS delete_col,
         coalesce(g.disagree OR coalesce(g.confidence < 0.8, false), false) AS review,
         heur.h
  FROM tbl t JOIN maker m USING (database_name, table_name) LEFT JOIN agree g USING (database_name, table_name) LEFT JOIN heur USING (database_name, table_name)),
cat AS (
  SELECT database_name, table_name, engine,
         json_extract_string(obj, '$.concept') AS concept, json_extract_string(obj, '$.scope') AS scope,
         coalesce(h, json_extract_string(obj, '$.source_type')) AS source_type,
         TRY_CAST(json_extract(obj, '$.authority_confidence') AS DOUBLE) AS authority_confidence,
         requires_dedup,
         CASE WHEN method = 'none' AND requires_dedup AND version_col IS NOT NULL THEN 'argmax' ELSE method END AS dedup_method,
         dedup_key, version_col, delete_col,
         CASE WHEN requires_dedup AND len(dedup_key) = 0 AND engine <> 'View' THEN 'unresolved_dedup' END AS conflict_type,
         CASE WHEN review THEN 'needs_review' ELSE 'auto' END AS review_status,
         TRY_CAST(json_extract(obj, '$.is_static') AS BOOLEAN) AS is_static
  FROM cat0),
ranked AS (
  SELECT *, database_name || '.' || table_name AS full_name,
         row_number() OVER (PARTITION BY concept, coalesce(scope, ''), source_type
           ORDER BY authority_confidence DESC NULLS LAST,
                    (ends_with(lower(table_name), 'bi') OR ends_with(lower(table_name), 'all') OR contains(lower(table_name), '_bi')) DESC,
                    database_name || '.' || table_name COLLATE "C" DESC) AS rn,
         max(authority_confidence) OVER (PARTITION BY concept, coalesce(scope, ''), source_type) AS top
  FROM cat),
elected AS (
  SELECT r.*, coalesce(top, 0) = 0 AS no_winner,
         first_value(full_name) OVER (PARTITION BY concept, coalesce(scope, ''), source_type ORDER BY rn) AS winner
  FROM ranked r),
dp AS (
  SELECT 'mirror' AS database_name, 'sales_cdc' AS table_name, 'sales_date' AS name, CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS ts FROM sales_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'mirror', 'sales_cdc', '_peerdb_synced_at', _peerdb_synced_at AT TIME ZONE 'UTC' FROM sales_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'mirror', 'order_cdc', 'order_ts', order_ts AT TIME ZONE 'UTC' FROM order_cdc WHERE _peerdb_is_deleted = 0
  UNION ALL SELECT 'mirror', 'order_cdc', '_peerdb_synced_at', _peerdb_synced_at AT TIME ZONE 'UTC' FROM order_cdc WHERE _peerdb_is_deleted = 0),
prof AS (SELECT database_name, table_name, name, count(ts) AS non_null, max(ts) AS max_ts,
                count(*) FILTER (WHERE ts > TIMESTAMP '2026-07-02 00:00:00') AS future FROM dp GROUP BY ALL),
valid AS (SELECT p.database_name, p.table_name, p.name FROM prof p
          WHERE non_null > 0 AND max_ts >= TIMESTAMP '2000-01-01 00:00:00' AND future < non_null * 0.5
            AND EXISTS (SELECT 1 FROM lst l WHERE l.database_name = p.database_name AND l.table_name = p.table_name AND l.name = p.name)),
pmaker AS (SELECT database_name, table_name, json_extract_string(obj, '$.event_date_column') AS proposal,
                  coalesce(TRY_CAST(json_extract(obj, '$.is_static') AS BOOLEAN), false) AS st
           FROM (SELECT p2.*, row_number() OVER (PARTITION BY database_name, table_name ORDER BY annotated_at DESC, provider DESC, payload DESC) AS k
                 FROM parsed p2 WHERE annotator = 'maker' AND obj IS NOT NULL AND json_type(obj) = 'OBJECT') q WHERE k = 1),
mirror AS (SELECT * FROM (VALUES ('mirror', 'sales_cdc'), ('mirror', 'order_cdc')) m(database_name, table_name)),
cand AS (
  SELECT v.*, pm.proposal, coalesce(pm.st, false) AS st,
         v.name = pm.proposal AND NOT (starts_with(lower(v.name), '_peerdb') OR starts_with(lower(v.name), '_sign') OR starts_with(lower(v.name), '_ver')
                                       OR starts_with(lower(v.name), '__')) AS is_prop,
         list_position(['salesdate', 'postingdate', 'invoicedate', 'transactiondate', 'orderdate', 'documentdate', 'billdate', 'eventdate',
                        'shipdate', 'deliverydate'], replace(lower(v.name), '_', '')) AS prio,
         ends_with(lower(v.name), 'date') AND NOT (starts_with(lower(v.name), '_peerdb') OR starts_with(lower(v.name), 'created')
           OR starts_with(lower(v.name), 'updated') OR starts_with(lower(v.name), 'modified') OR starts_with(lower(v.name), 'synced')
           OR starts_with(lower(v.name), 'inserted')) AS dateish
  FROM valid v LEFT JOIN pmaker pm USING (database_name, table_name)),
per AS (SELECT database_name, table_name, max(name) FILTER (WHERE is_prop) AS by_prop, arg_min(name, prio) FILTER (WHERE prio > 0) AS by_prio,
               count(*) FILTER (WHERE dateish) AS n_dateish, max(name) FILTER (WHERE dateish) AS only_date FROM cand GROUP BY ALL),
pick AS (
  SELECT m.database_name, m.table_name,
         CASE WHEN coalesce(pm.st, false) THEN NULL ELSE coalesce(per.by_prop, per.by_prio, CASE WHEN per.n_dateish = 1 THEN per.only_date END) END AS event_date_column,
         CASE WHEN coalesce(pm.st, false) THEN 'none' WHEN per.by_prop IS NOT NULL THEN 'proposal' WHEN per.by_prio IS NOT NULL THEN 'priority'
              WHEN per.n_dateish = 1 THEN 'only_date' ELSE 'none' END AS source
  FROM mirror m LEFT JOIN per USING (database_name, table_name) LEFT JOIN pmaker pm USING (database_name, table_name)),
s_latest AS (SELECT DISTINCT ON (database_name, table_name, name) database_name, table_name, name, type
                FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns)
                ORDER BY database_name, table_name, name, position),
s_b AS (SELECT *, lower(name) AS n,
             regexp_replace(regexp_replace(type, '^(?:Nullable|LowCardinality)\((.*)\)$', '\1'), '^(?:Nullable|LowCardinality)\((.*)\)$', '\1') AS bt
      FROM s_latest),
s_f AS (SELECT database_name, table_name, name, type,
             starts_with(n, '_peerdb') OR starts_with(n, '_sign') OR starts_with(n, '_ver') OR starts_with(n, '__') AS technical,
             starts_with(bt, 'Date') OR regexp_matches(n, 'date|time|day|month|period') AS date_candidate,
             n = 'id' OR ends_with(n, '_id') OR ends_with(n, '_no') OR ends_with(n, 'entryno') OR starts_with(n, 'doc_') AS identifier,
             regexp_matches(n, '(campaign|ad[ _]group|keyword|search[ _]term|portfolio|journey|report[ _]name|creative)|((^|_)(sku|asin|mat|listing|merchant)(_(code|id|no))?$)') AS entity,
             contains(n, 'categor') AS category,
             regexp_matches(bt, '^(Int|UInt|Float|Decimal)') OR regexp_matches(n, 'sales|mrp|amount|revenue|value|price|qty|quantity|net|gross|disc|tax|margin|total|cost|gmv') AS numericish
      FROM s_b),
s_seg AS (SELECT database_name, table_name, name FROM (
  SELECT database_name, table_name, name,
         contains(type, 'String') AND NOT (technical OR (NOT technical AND numericish) OR date_candidate OR identifier OR entity OR category) AS segment
  FROM s_f) WHERE segment),
s_pos AS (SELECT DISTINCT ON (database_name, table_name, name) database_name, table_name, name, position
        FROM warehouse_columns WHERE snapshot_at = (SELECT max(snapshot_at) FROM warehouse_columns) ORDER BY database_name, table_name, name, position),
s_vals AS (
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
s_card AS (SELECT database_name, table_name, name, count(DISTINCT value) AS n_distinct FROM s_vals WHERE value IS NOT NULL GROUP BY ALL),
s_c AS (
  SELECT s.database_name, s.table_name, s.name, p.position, cd.n_distinct,
         CASE WHEN list_position(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'],
                   list_filter(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'], lambda w: contains(lower(s.name), w))[1]) > 0
              THEN list_position(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'],
                   list_filter(['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency'], lambda w: contains(lower(s.name), w))[1]) - 1
              WHEN regexp_matches(lower(s.name), 'type|status|flag|is_|mmm') THEN 90 ELSE 50 END AS rank_key
  FROM s_seg s JOIN s_pos p USING (database_name, table_name, name) JOIN s_card cd USING (database_name, table_name, name)
  WHERE cd.n_distinct BETWEEN 3 AND 65),
s_k AS (SELECT *, bool_or(rank_key < 90) OVER (PARTITION BY database_name, table_name) AS has_regular FROM s_c),
s_chosen AS (SELECT *, row_number() OVER (PARTITION BY database_name, table_name ORDER BY rank_key, position, name) AS rank
           FROM s_k WHERE rank_key < 90 OR NOT has_regular),
pmaker2 AS (SELECT database_name, table_name,
                   CAST(trunc(TRY_CAST(json_extract(obj, '$.monitor_frequency_weeks') AS DOUBLE)) AS INTEGER) AS monitor_frequency_weeks,
                   CASE WHEN TRY_CAST(json_extract(obj, '$.expected_cadence_weeks') AS DOUBLE) BETWEEN 0.001 AND 8
                        THEN TRY_CAST(json_extract(obj, '$.expected_cadence_weeks') AS DOUBLE) END AS expected_cadence_weeks,
                   json_extract_string(obj, '$.event_date_column') AS proposal
            FROM maker),
ent AS (SELECT * FROM cat WHERE NOT contains(engine, 'View') AND lower(database_name) NOT IN ('system', 'default')),
tt AS (
  SELECT e.database_name, e.table_name, '' AS variable, m.monitor_frequency_weeks, m.expected_cadence_weeks, e.is_static,
         CASE WHEN pk.table_name IS NOT NULL THEN pk.event_date_column
              WHEN EXISTS (SELECT 1 FROM lst l WHERE l.database_name = e.database_name AND l.table_name = e.table_name AND l.name = m.proposal)
              THEN m.proposal END AS event_date_column,
         'active' AS status
  FROM ent e LEFT JOIN pmaker2 m USING (database_name, table_name) LEFT JOIN pick pk USING (database_name, table_name)),
targets AS (
  SELECT * FROM tt
  UNION ALL
  SELECT tt.database_name, tt.table_name, sc.name, tt.monitor_frequency_weeks, tt.expected_cadence_weeks, tt.is_static, tt.event_date_column, tt.status
  FROM tt JOIN s_chosen sc USING (database_name, table_name) WHERE sc.rank <= 3)
SELECT * FROM targets
