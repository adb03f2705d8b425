SELECT session_id, from_page, to_page FROM period_steps
