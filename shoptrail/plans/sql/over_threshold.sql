SELECT DISTINCT user_id FROM user_ad_days WHERE click_count >= 100
