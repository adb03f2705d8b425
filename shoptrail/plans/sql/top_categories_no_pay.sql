SELECT category_id, click_count, order_count, 0::BIGINT AS pay_count,
  row_number() OVER (ORDER BY click_count DESC, order_count DESC, category_id)::INT AS rank
FROM period_categories WHERE click_count + order_count > 0 ORDER BY 5 LIMIT 10
