WITH kept AS (
  SELECT condition_id, page_flow, session_id, has_session, ts, page_id FROM conditions JOIN actions
    ON (start_date IS NULL OR action_date >= start_date) AND (end_date IS NULL OR action_date <= end_date)
), moves AS (
  SELECT condition_id, page_flow, page_id AS from_page,
    lead(page_id) OVER (PARTITION BY condition_id, session_id ORDER BY ts, page_id) AS to_page
  FROM kept WHERE has_session AND ts IS NOT NULL
), visits AS (
  SELECT condition_id, page_id AS from_page, count(*) AS visit_count FROM kept GROUP BY ALL
)
SELECT condition_id, from_page, to_page, count(*) AS hop_count, visit_count, hop_count / visit_count AS rate
FROM moves JOIN visits USING (condition_id, from_page)
WHERE contains(',' || page_flow || ',', ',' || from_page || ',' || to_page || ',')
GROUP BY condition_id, from_page, to_page, visit_count
