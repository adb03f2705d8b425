WITH placed AS (
  SELECT DISTINCT user_id::VARCHAR AS user_id, ts FROM actions WHERE kind = 'order' AND user_id <> -1
), credits AS (
  SELECT user_id, ad_id FROM placed JOIN clicks USING (user_id)
  WHERE epoch_ms(ts) - ms BETWEEN 0 AND 86400000
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY ms DESC, ad_id) = 1
)
SELECT ad_id, click_count, count(user_id) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ALL) LEFT JOIN credits USING (ad_id)
GROUP BY ALL
