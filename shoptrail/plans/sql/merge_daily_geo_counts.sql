SELECT day, area, city, ad_id, count(*) AS click_count, min(arrived_at::DATE) AS first_load,
  max(arrived_at::DATE) AS last_load, count(DISTINCT arrived_at::DATE) AS load_count
FROM clicks GROUP BY ALL
