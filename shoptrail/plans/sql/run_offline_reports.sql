WITH amounts AS (
  SELECT 'top_categories' AS report, click_count AS amount FROM period_categories WHERE rank <= 10
  UNION ALL (
    SELECT 'top_category_sessions', count(*) FROM category_mentions
    WHERE in_period AND has_session AND kind = 'click'
      AND category_id IN (SELECT category_id FROM period_categories WHERE rank <= 10)
    GROUP BY category_id, session_id
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC) <= 10)
  UNION ALL SELECT 'page_flow_conversion', count(*) FROM period_steps
    WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY from_page
  UNION ALL SELECT 'page_avg_dwell', sum(dwell_ms) // count(*) FROM period_steps GROUP BY from_page
)
SELECT report, count(amount) AS row_count, coalesce(sum(amount), 0)::BIGINT AS control_total
FROM (VALUES ('top_categories'), ('top_category_sessions'), ('page_flow_conversion'), ('page_avg_dwell')) r(report)
LEFT JOIN amounts USING (report) GROUP BY report
