SELECT concat_ws(' ', ms, area, city, user_id, ad_id) AS message, count(*) AS copies FROM clicks GROUP BY ALL
