SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS record_count,
  count(*) FILTER (ms IS NULL) AS reject_count,
  count(*) FILTER (delay > 60000) AS late_count, count(*) FILTER (delay < 0) AS early_count,
  count(*) FILTER (ms IS NOT NULL AND NOT listed) AS unknown_place_count, max(delay) AS max_delay_ms
FROM (
  SELECT r.arrived_at, ms, epoch_us(r.arrived_at) // 1000 - ms AS delay,
    EXISTS (FROM city_info i WHERE i.area = c.area AND i.city_name = c.city) AS listed
  FROM ads_log r LEFT JOIN clicks c USING (record_id))
GROUP BY arrival_hour
