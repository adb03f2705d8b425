SELECT user_id, user_id NOT IN (SELECT user_id FROM banned_users) AS is_new FROM blacklist
