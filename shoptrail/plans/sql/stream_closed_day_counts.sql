SELECT day, area, ad_id, count(*) AS click_count FROM clicks
WHERE arrived_at < day + INTERVAL 26 HOUR AND day + INTERVAL 26 HOUR <= (SELECT max(arrived_at) FROM clicks)
GROUP BY ALL
