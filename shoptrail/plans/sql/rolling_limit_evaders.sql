WITH counted AS (
  SELECT user_id, ad_id, clicked_at, count(*) OVER (PARTITION BY user_id, ad_id, day) AS daily,
    count(*) OVER (PARTITION BY user_id, ad_id ORDER BY ms RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
      AS rolling
  FROM clicks
)
SELECT user_id, ad_id, max(rolling) AS peak_rolling, max(daily) AS peak_daily,
  min(clicked_at) FILTER (rolling >= 100) AS reached_at
FROM counted GROUP BY user_id, ad_id HAVING peak_rolling >= 100 AND peak_daily < 100
