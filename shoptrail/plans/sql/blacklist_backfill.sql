WITH offences AS (
  SELECT user_id, list(clicked_at ORDER BY ms)[100] AS banned_at, ad_id, count(*) AS day_clicks
  FROM clicks GROUP BY user_id, ad_id, day HAVING count(*) >= 100
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY banned_at, ad_id) = 1
)
SELECT *, (SELECT count(*) FROM clicks c WHERE c.user_id = o.user_id AND clicked_at > banned_at) AS later_clicks,
  user_id IN (SELECT user_id FROM banned_users) AS already_banned
FROM offences o
