SELECT ad_id, coalesce(gender, 'unknown') AS gender, coalesce(age_group, 'unknown') AS age_group,
  count(*) AS click_count
FROM clicks c LEFT JOIN accounts a ON a.user_id::VARCHAR = c.user_id GROUP BY ALL
