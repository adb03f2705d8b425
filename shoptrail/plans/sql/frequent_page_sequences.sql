WITH RECURSIVE visits AS MATERIALIZED (
  SELECT session_id, step_no, from_page AS page FROM steps WHERE from_page IS DISTINCT FROM to_page
), total AS MATERIALIZED (
  SELECT count(DISTINCT session_id) FROM visits
), held AS (
  SELECT DISTINCT session_id, []::BIGINT[] AS pages, 0::BIGINT AS at_step FROM visits
  UNION ALL
  SELECT session_id, list_append(pages, page), min(step_no) FROM held JOIN visits USING (session_id)
  WHERE step_no > at_step GROUP BY session_id, pages, page
  QUALIFY count(*) OVER (PARTITION BY pages, page) * 20 >= greatest(100, (FROM total))
)
SELECT array_to_string(pages, '-') AS page_sequence, len(pages)::INT AS step_count, count(*) AS session_count,
  count(*) / (FROM total) AS support
FROM held WHERE len(pages) > 1 GROUP BY pages
