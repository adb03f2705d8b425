WITH used AS (
  SELECT * FROM actions WHERE ts IS NOT NULL
), favourites AS (
  SELECT user_id, click_category_id::VARCHAR AS top_category FROM used WHERE kind = 'click'
  GROUP BY user_id, top_category
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, top_category) = 1
)
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ts::DATE) AS active_days,
  count(DISTINCT session_id) FILTER (has_session) AS session_count,
  count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
  count(*) FILTER (kind = 'pay') AS pay_count, top_category,
  user_id::VARCHAR IN (SELECT user_id FROM banned_users) AS banned
FROM user_info LEFT JOIN used USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category
