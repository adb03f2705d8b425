SELECT record_id, ad_id, user_id, clicked_at, ts AS ordered_at
FROM clicks
JOIN (SELECT DISTINCT user_id::VARCHAR AS user_id, ts FROM actions WHERE kind = 'order' AND user_id <> -1)
  USING (user_id)
WHERE epoch_ms(ts) - ms BETWEEN 0 AND 1800000
