-- Adjudicator answers applied to catalog entries in review when confident, else only their note.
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
adj AS (
  SELECT p.database_name, p.table_name, p.obj AS ans,
         TRY_CAST(json_extract_string(TRY_CAST(x.fixed AS JSON), '$.confidence') AS DOUBLE) AS confidence,
         json_extract_string(TRY_CAST(x.fixed AS JSON), '$.note') AS note,
         row_number() OVER (PARTITION BY p.database_name, p.table_name ORDER BY p.annotated_at DESC, p.provider DESC, p.payload DESC) AS k
  FROM parsed p JOIN f x ON x.database_name = p.database_name AND x.table_name = p.table_name AND x.annotator = p.annotator
                        AND x.annotated_at = p.annotated_at AND x.payload = p.payload AND x.provider = p.provider
  WHERE p.annotator = 'adjudicator' AND p.valid),
j AS (SELECT c.*, a2.ans, a2.confidence, a2.note, coalesce(a2.confidence >= 0.75, false) AS applied
      FROM cat c JOIN adj a2 ON a2.database_name = c.database_name AND a2.table_name = c.table_name AND a2.k = 1
      WHERE c.review_status = 'needs_review'),
v AS (SELECT *,
             CASE WHEN applied THEN coalesce(TRY_CAST(json_extract(ans, '$.requires_dedup') AS BOOLEAN), false) ELSE requires_dedup END AS req2,
             CASE WHEN applied THEN coalesce(CAST(json_extract(ans, '$.dedup_key') AS VARCHAR[]), []) ELSE dedup_key END AS key2
      FROM j)
SELECT database_name, table_name, applied,
       CASE WHEN applied THEN json_extract_string(ans, '$.concept') ELSE concept END AS concept,
       CASE WHEN applied THEN json_extract_string(ans, '$.source_type') ELSE source_type END AS source_type,
       req2 AS requires_dedup,
       CASE WHEN applied THEN greatest(authority_confidence, TRY_CAST(json_extract(ans, '$.authority_confidence') AS DOUBLE)) ELSE authority_confidence END AS authority_confidence,
       CASE WHEN applied THEN 'confirmed' ELSE review_status END AS review_status,
       CASE WHEN applied THEN CASE WHEN req2 AND len(key2) = 0 THEN 'unresolved_dedup' END ELSE conflict_type END AS conflict_type,
       CASE WHEN NOT applied THEN substring(note, 1, 500) END AS note
FROM v
