WITH paths AS (
  SELECT session_id, from_page || '-' || lead(from_page, 1) OVER w || '-' || lead(from_page, 2) OVER w
    || '-' || lead(from_page, 3) OVER w AS path
  FROM steps WHERE from_page IS DISTINCT FROM to_page WINDOW w AS (PARTITION BY session_id ORDER BY step_no)
)
SELECT path, count(*) AS path_count, count(DISTINCT session_id) AS session_count,
  row_number() OVER (ORDER BY path_count DESC, path)::INT AS rank
FROM paths WHERE path IS NOT NULL GROUP BY path QUALIFY rank <= 100
