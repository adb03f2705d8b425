SELECT CASE grouping(ad_id, day, area, city)
    WHEN 0 THEN 'city' WHEN 1 THEN 'area' WHEN 3 THEN 'day' WHEN 7 THEN 'ad' ELSE 'all' END AS level,
  ad_id, day, area, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM clicks GROUP BY ROLLUP (ad_id, day, area, city) HAVING count(*) > 0
