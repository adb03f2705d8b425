SELECT from_page, to_page, count(*) AS hop_count, count(DISTINCT session_id) AS session_count,
  hop_count / sum(hop_count) OVER (PARTITION BY from_page) AS probability
FROM steps WHERE to_page IS NOT NULL GROUP BY from_page, to_page
