SELECT session_id, step_no, ts AS action_time, from_page, to_page, dwell_ms FROM steps WHERE to_page IS NOT NULL
