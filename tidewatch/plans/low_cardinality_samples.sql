-- Values of the sales feed's text columns over the last year, for columns with at most 65 of them.
WITH r AS (SELECT * FROM sales_cdc WHERE (CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END) > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 365 DAY
                                      AND (CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END) <= TIMESTAMP '2026-07-01 00:00:00'),
v AS (
  SELECT DISTINCT column_name, value FROM r,
    LATERAL (VALUES ('platform', platform), ('region', region), ('brand', brand), ('category', category), ('sku', sku)) x(column_name, value)
  WHERE value IS NOT NULL AND length(value) <= 64)
SELECT column_name, CAST(count(*) AS INTEGER) AS n_values, list(value ORDER BY value COLLATE "C") AS sample_values
FROM v GROUP BY column_name HAVING count(*) <= 65
