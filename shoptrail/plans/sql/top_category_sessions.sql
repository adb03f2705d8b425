SELECT category_id, session_id, count(*) AS click_count,
  row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank
FROM category_mentions
WHERE in_period AND has_session AND kind = 'click'
  AND category_id IN (SELECT category_id FROM period_categories WHERE rank <= 10)
GROUP BY category_id, session_id QUALIFY rank <= 10
