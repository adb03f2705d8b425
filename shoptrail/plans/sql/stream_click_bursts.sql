WITH gaps AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS gap FROM clicks
), runs AS (
  SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY user_id ORDER BY ms) AS run FROM gaps
)
SELECT user_id, min(clicked_at) AS started_at, max(clicked_at) AS ended_at, count(*) AS click_count,
  count(DISTINCT ad_id) AS ad_count
FROM runs GROUP BY user_id, run HAVING count(*) >= 10
