SELECT p.product_id, extend_info, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  row_number() OVER (PARTITION BY extend_info
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, p.product_id)::INT AS rank
FROM product_info p LEFT JOIN product_mentions m ON m.product_id = p.product_id::VARCHAR
GROUP BY p.product_id, extend_info
