WITH cells AS (
  SELECT 'user_visit_action' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_visit_action)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'user_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'product_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'city_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM city_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), stored_columns AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('user_visit_action', 'user_info', 'product_info', 'city_info')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
  count(DISTINCT cell) AS distinct_count
FROM stored_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
