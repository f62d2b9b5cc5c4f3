-- Segment values whose last five gaps differ by a factor of two from all earlier ones.
WITH l AS (
  SELECT *, CASE
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(sales_date), '%d/%m/%Y')
         WHEN regexp_full_match(trim(sales_date), '[0-9]{9,11}') THEN make_timestamp(CAST(trim(sales_date) AS BIGINT) * 1000000)
       END AS ets
  FROM sales_cdc WHERE _peerdb_is_deleted = 0
),
r AS (SELECT * FROM l WHERE ets > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY AND ets <= TIMESTAMP '2026-07-01 00:00:00'),
u AS (SELECT 'platform' AS variable, platform AS value, CAST(ets AS DATE) AS day FROM r
      UNION SELECT 'region', region, CAST(ets AS DATE) FROM r
      UNION SELECT 'brand', brand, CAST(ets AS DATE) FROM r
      UNION SELECT 'category', category, CAST(ets AS DATE) FROM r),
g AS (SELECT variable, value, day - lag(day) OVER (PARTITION BY variable, value ORDER BY day) AS gap, day FROM u WHERE value IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY variable, value ORDER BY day DESC) AS n FROM g WHERE gap IS NOT NULL),
m AS (SELECT variable, value, median(gap) FILTER (n > 5) AS learned_gap_days, median(gap) FILTER (n <= 5) AS recent_gap_days,
             count(*) FILTER (n > 5) AS learned, max(day) AS last_day
      FROM n GROUP BY variable, value)
SELECT variable, value, learned_gap_days, recent_gap_days, recent_gap_days / learned_gap_days AS ratio,
       CASE WHEN recent_gap_days >= 2 * learned_gap_days THEN 'slower' ELSE 'faster' END AS direction
FROM m
WHERE learned >= 3 AND (recent_gap_days >= 2 * learned_gap_days OR recent_gap_days <= learned_gap_days / 2)
  AND DATE '2026-07-01' - last_day <= greatest(learned_gap_days, 3)
