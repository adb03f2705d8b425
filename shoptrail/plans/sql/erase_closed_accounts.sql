WITH logs AS (
  SELECT 'user_visit_action' AS table_name, action_date, user_id, session_id FROM user_visit_action
  UNION ALL SELECT 'mobile_visit_action', action_date, user_id, session_id FROM mobile_visit_action
), closed AS (
  SELECT user_id, session_id FROM logs WHERE user_id <> -1 AND user_id NOT IN (SELECT user_id FROM user_info)
), judged AS (
  SELECT table_name, coalesce(action_date, '') AS day,
    user_id IN (SELECT user_id FROM closed) OR user_id = -1
      AND session_id IN (SELECT session_id FROM closed WHERE regexp_matches(session_id, '[^\x00-\x20]')) AS erased
  FROM logs
  UNION ALL
  SELECT 'ads_log', arrived_at::DATE::VARCHAR, is_click AND fields[4] IN (SELECT user_id::VARCHAR FROM closed)
  FROM messages
)
SELECT table_name, day, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
  rows_before - rows_erased AS rows_kept
FROM judged GROUP BY table_name, day
