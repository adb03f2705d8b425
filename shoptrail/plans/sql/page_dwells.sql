SELECT session_id, from_page AS page_id, dwell_ms FROM period_steps
