SELECT * FROM period_categories WHERE rank <= 10
