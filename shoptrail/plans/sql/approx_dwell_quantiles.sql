SELECT page_id, n AS dwell_count, dwells[(n * 50 + 99) // 100] AS p50_ms, dwells[(n * 90 + 99) // 100] AS p90_ms,
  dwells[(n * 99 + 99) // 100] AS p99_ms
FROM (SELECT from_page AS page_id, count(*) AS n, list(dwell_ms ORDER BY dwell_ms) AS dwells
  FROM steps WHERE to_page IS NOT NULL GROUP BY from_page)
