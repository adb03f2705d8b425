SELECT day, area, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
