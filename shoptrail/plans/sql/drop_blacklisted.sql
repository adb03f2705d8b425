SELECT * EXCLUDE ms FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users)
