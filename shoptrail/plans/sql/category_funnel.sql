WITH used AS (
  SELECT * FROM category_mentions WHERE has_session AND ts IS NOT NULL
), clicked AS (
  SELECT session_id, category_id, min(ts) AS clicked_at FROM used WHERE kind = 'click' GROUP BY ALL
), ordered AS (
  SELECT session_id, category_id, min(ts) AS ordered_at FROM used JOIN clicked USING (session_id, category_id)
  WHERE kind = 'order' AND ts >= clicked_at GROUP BY ALL
), paid AS (
  SELECT session_id, category_id, min(ts) AS paid_at FROM used JOIN ordered USING (session_id, category_id)
  WHERE kind = 'pay' AND ts >= ordered_at GROUP BY ALL
)
SELECT category_id, count(*) AS click_sessions, count(ordered_at) AS order_sessions, count(paid_at) AS pay_sessions,
  order_sessions / click_sessions AS order_rate, pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM clicked LEFT JOIN ordered USING (session_id, category_id) LEFT JOIN paid USING (session_id, category_id)
GROUP BY category_id
