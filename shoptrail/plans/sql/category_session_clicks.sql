SELECT category_id, session_id, count(*) AS click_count FROM category_mentions
WHERE in_period AND has_session AND kind = 'click'
  AND category_id IN (SELECT category_id FROM period_categories WHERE rank <= 10)
GROUP BY ALL
