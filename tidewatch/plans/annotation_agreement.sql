-- Maker against checker annotation per table, and whether the table needs human review.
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
  FROM maker m LEFT JOIN checker c USING (database_name, table_name) LEFT JOIN heur USING (database_name, table_name))
SELECT database_name, table_name, has_checker, NOT disagree AS agreed, confidence,
       disagree OR coalesce(confidence < 0.8, false) AS needs_review,
       CASE WHEN disagree THEN 'checker disagrees' WHEN coalesce(confidence < 0.8, false) THEN 'low confidence' END AS reason
FROM agree
