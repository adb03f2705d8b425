SELECT day, ad_id, user_id, click_count AS click_estimate FROM user_ad_days WHERE click_count >= 100
