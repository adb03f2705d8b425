SELECT from_page AS page_id, count(*) AS visit_count, count(*) FILTER (step_no = 1) AS entry_count,
  count(*) FILTER (to_page IS NULL) AS exit_count,
  count(*) FILTER (step_no = 1 AND to_page IS NULL) AS bounce_count,
  exit_count / visit_count AS exit_rate, bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM steps GROUP BY from_page
