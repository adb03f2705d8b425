WITH searches AS (
  SELECT session_id, ts, keyword FROM session_actions WHERE keyword IS NOT NULL
), credited AS (
  SELECT s.keyword, count(*) AS clicks
  FROM (SELECT session_id, ts FROM session_actions WHERE kind = 'click') c
  ASOF JOIN (SELECT session_id, ts, min(keyword) AS keyword FROM searches GROUP BY ALL) s
    ON c.session_id = s.session_id AND c.ts >= s.ts
  GROUP BY ALL
)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
  coalesce(max(clicks), 0) AS click_count
FROM searches LEFT JOIN credited USING (keyword) GROUP BY keyword
