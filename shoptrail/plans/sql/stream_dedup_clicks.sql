SELECT DISTINCT clicked_at, area, city, user_id, ad_id FROM clicks
