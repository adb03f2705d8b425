SELECT * FROM ranked_ads
