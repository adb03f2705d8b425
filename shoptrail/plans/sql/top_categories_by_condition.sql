SELECT condition_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  row_number() OVER (PARTITION BY condition_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM conditions JOIN category_mentions
  ON (start_date IS NULL OR action_date >= start_date) AND (end_date IS NULL OR action_date <= end_date)
GROUP BY condition_id, category_id QUALIFY rank <= 10
