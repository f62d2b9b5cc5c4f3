-- Plain decimal text to a number, everything else NULL.
SELECT net_sales,
       CASE WHEN regexp_full_match(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS value
FROM (SELECT DISTINCT net_sales FROM sales_cdc)
