SELECT * FROM user_ad_days
