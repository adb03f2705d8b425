SELECT 'date:area:city:ads' AS store_key, concat_ws('_', day, area, city, ad_id) AS field, count(*)::VARCHAR AS value
FROM clicks GROUP BY field
UNION ALL SELECT 'top3_ads_per_day:' || day, area, top_ads_json FROM top_ads
UNION ALL SELECT 'blacklist', user_id, NULL FROM blacklist
