-- Share of freshness runs in each status per table over 30 days.
WITH h AS (SELECT * FROM freshness_history
           WHERE checked_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND checked_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
r AS (SELECT database_name, table_name, checked_at, bool_or(freshness_status = 'dead') AS dead, bool_or(freshness_status = 'stale') AS stale
      FROM h GROUP BY ALL)
SELECT database_name, table_name, count(*) AS runs, count(*) FILTER (NOT dead AND NOT stale) / count(*) AS fresh_share,
       count(*) FILTER (stale AND NOT dead) / count(*) AS stale_share, count(*) FILTER (dead) / count(*) AS dead_share
FROM r GROUP BY database_name, table_name
