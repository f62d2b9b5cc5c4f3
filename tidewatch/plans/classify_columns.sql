-- Name and type flags of every column of the latest listing.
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
      FROM b)
SELECT database_name, table_name, name, technical, NOT technical AND numericish AS measure, date_candidate, identifier, entity, category,
       contains(type, 'String') AND NOT (technical OR (NOT technical AND numericish) OR date_candidate OR identifier OR entity OR category) AS segment
FROM f
