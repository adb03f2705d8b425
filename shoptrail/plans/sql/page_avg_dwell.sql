SELECT from_page AS page_id, count(*) AS dwell_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM period_steps GROUP BY from_page
