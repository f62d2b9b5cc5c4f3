-- Each sales day's total as known two days after its start and as known now.
WITH s AS (SELECT order_id, line_no, _peerdb_version AS v, _peerdb_is_deleted AS d, _peerdb_synced_at AT TIME ZONE 'UTC' AS synced,
       CAST(CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS DATE) AS day,
       CASE WHEN regexp_full_match(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(net_sales, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(30, 6)) END AS amount FROM sales_cdc),
asked AS (SELECT DISTINCT order_id, line_no, day, day + INTERVAL 2 DAY AS at, true AS first FROM s WHERE day IS NOT NULL
          UNION ALL SELECT DISTINCT order_id, line_no, day, TIMESTAMP '2026-07-01 00:00:00', false FROM s WHERE day IS NOT NULL),
known AS (SELECT a.order_id, a.line_no, a.day AS want, a.first, s.*EXCLUDE (order_id, line_no),
                 rank() OVER (PARTITION BY a.order_id, a.line_no, a.day, a.first ORDER BY s.v DESC) AS place
          FROM asked a JOIN s ON s.order_id = a.order_id AND s.line_no IS NOT DISTINCT FROM a.line_no AND s.synced <= a.at),
best AS (SELECT *, max(d) OVER (PARTITION BY order_id, line_no, want, first) AS gone,
                row_number() OVER (PARTITION BY order_id, line_no, want, first ORDER BY day DESC NULLS LAST, amount DESC NULLS LAST) AS n
         FROM known WHERE place = 1),
t AS (SELECT want AS day, round(coalesce(sum(amount) FILTER (first), 0), 2) AS f, round(coalesce(sum(amount) FILTER (NOT first), 0), 2) AS c
      FROM best WHERE n = 1 AND gone = 0 AND day = want GROUP BY want)
SELECT day, CAST(f AS DOUBLE) AS first_total, CAST(c AS DOUBLE) AS current_total, CAST(c - f AS DOUBLE) AS change
FROM t WHERE day + INTERVAL 2 DAY <= TIMESTAMP '2026-07-01 00:00:00'
