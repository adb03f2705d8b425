WITH marked AS (
  SELECT *, area <> lag(area) OVER w AND ms - lag(ms) OVER w <= 60000 AS jumped
  FROM clicks WINDOW w AS (PARTITION BY user_id ORDER BY ms, area)
)
SELECT user_id, count(*) FILTER (jumped) AS jump_count, count(*) AS click_count,
  count(DISTINCT area) AS area_count, min(clicked_at) FILTER (jumped) AS first_jump_at,
  user_id IN (SELECT user_id FROM banned_users) AS already_banned
FROM marked GROUP BY user_id HAVING jump_count > 0
