-- Sales date text in the four accepted forms to a UTC timestamp, else NULL.
WITH d AS (SELECT DISTINCT sales_date, trim(sales_date, ' ' || chr(9) || chr(10) || chr(13)) AS s FROM sales_cdc)
SELECT sales_date,
       CASE
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%d/%m/%Y')
         WHEN regexp_full_match(s, '[0-9]{9,11}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
       END AS event_ts
FROM d
