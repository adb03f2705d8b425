WITH RECURSIVE reached AS (
  SELECT session_id, 1 AS stage, min(step_no) AS at_step FROM steps WHERE from_page = 1 GROUP BY session_id
  UNION ALL
  SELECT session_id, stage + 1, min(step_no) FROM reached JOIN steps USING (session_id)
  WHERE stage < 7 AND from_page = stage + 1 AND step_no > at_step GROUP BY session_id, stage
)
SELECT stage::INT AS stage, stage::BIGINT AS page_id, n AS session_count,
  n / nullif(lag(n) OVER (ORDER BY stage), 0) AS step_rate,
  n / nullif(first(n) OVER (ORDER BY stage), 0) AS overall_rate
FROM (SELECT stage, count(session_id) AS n FROM range(1, 8) s(stage) LEFT JOIN reached USING (stage) GROUP BY ALL)
