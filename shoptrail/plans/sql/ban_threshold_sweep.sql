SELECT threshold, count(user_id) AS user_count, coalesce(sum(total), 0)::BIGINT AS click_count,
  coalesce(sum(total), 0) / nullif((SELECT count(*) FROM clicks), 0) AS click_share
FROM (VALUES (10), (25), (50), (100), (200), (500)) t(threshold)
LEFT JOIN (SELECT user_id, max(click_count) AS peak, sum(click_count) AS total FROM user_ad_days GROUP BY ALL)
  ON peak >= threshold
GROUP BY threshold
