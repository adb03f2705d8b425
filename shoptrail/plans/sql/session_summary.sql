SELECT session_id, first(user_id ORDER BY ts, user_id) FILTER (user_id <> -1) AS user_id,
  min(ts) AS started_at, max(ts) AS ended_at, date_diff('second', min(ts), max(ts)) AS duration_s,
  count(*) AS action_count, count(DISTINCT page_id) AS page_count,
  count(*) FILTER (kind = 'search') AS search_count, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM session_actions GROUP BY session_id
