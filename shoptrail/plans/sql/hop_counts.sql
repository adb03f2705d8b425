SELECT from_page, to_page, count(*) AS hop_count FROM period_steps
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY ALL
