SELECT from_page, to_page, from_page || '-' || to_page AS hop, count(*) AS hop_count, visit_count,
  hop_count / visit_count AS rate
FROM period_steps
JOIN (SELECT page_id, count(*) AS visit_count FROM actions WHERE in_period GROUP BY ALL) ON page_id = from_page
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY from_page, to_page, visit_count
