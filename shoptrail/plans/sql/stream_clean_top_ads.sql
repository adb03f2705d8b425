SELECT day, area, ad_id, count(*) AS click_count,
  row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id)::INT AS rank
FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist) GROUP BY day, area, ad_id QUALIFY rank <= 3
