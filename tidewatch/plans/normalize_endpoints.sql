-- Endpoint template of each request URL: identifier path segments become {id}.
WITH u AS (SELECT DISTINCT http_request.url AS url FROM log_entries WHERE http_request.url IS NOT NULL),
p AS (SELECT url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) AS path FROM u)
SELECT url,
       array_to_string(list_transform(string_split(CASE WHEN path = '' THEN '/' ELSE path END, '/'),
         lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,}')
                   THEN '{id}' ELSE s END), '/') AS endpoint
FROM p
