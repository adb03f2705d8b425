SELECT hour_start, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  row_number() OVER (PARTITION BY hour_start
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM category_mentions WHERE ts IS NOT NULL)
GROUP BY hour_start, category_id QUALIFY rank <= 10
