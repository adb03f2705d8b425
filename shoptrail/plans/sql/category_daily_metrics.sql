WITH daily AS (
  SELECT day, category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (PARTITION BY day
      ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
  FROM (SELECT *, ts::DATE AS day FROM category_mentions WHERE ts IS NOT NULL) GROUP BY day, category_id
)
SELECT d.*, p.rank AS previous_rank
FROM daily d LEFT JOIN daily p ON p.category_id = d.category_id AND p.day = d.day - 1
