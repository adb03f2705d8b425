SELECT * FROM top_ads
