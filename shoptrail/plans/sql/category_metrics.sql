SELECT * EXCLUDE rank FROM period_categories
