SELECT * FROM user_visit_action WHERE action_date BETWEEN '2025-03-04' AND '2025-03-15'
