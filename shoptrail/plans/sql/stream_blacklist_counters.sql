SELECT day, ad_id, user_id, count(*) AS click_count, user_id IN (SELECT user_id FROM blacklist) AS banned
FROM counted_clicks GROUP BY day, ad_id, user_id
