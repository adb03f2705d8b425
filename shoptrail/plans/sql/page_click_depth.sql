WITH RECURSIVE links AS MATERIALIZED (
  SELECT from_page, to_page, count(DISTINCT session_id) AS weight FROM steps WHERE from_page <> to_page
  GROUP BY from_page, to_page QUALIFY weight >= 2 AND weight * 100 >= sum(weight) OVER (PARTITION BY from_page)
), site AS MATERIALIZED (
  SELECT DISTINCT from_page AS page_id FROM steps
), walks AS (
  SELECT page_id, 0 AS depth, NULL::BIGINT AS via_page FROM site WHERE page_id = 1
  UNION ALL
  SELECT to_page, depth + 1, min(from_page) FROM walks JOIN links ON from_page = page_id
  WHERE depth < (SELECT count(*) FROM site) GROUP BY to_page, depth
)
SELECT page_id, depth, via_page FROM site LEFT JOIN walks USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY depth) = 1
