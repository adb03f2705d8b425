SELECT rule_name, failed_rows, total_rows FROM (
  SELECT count(*) AS total_rows,
    count(*) FILTER (NOT has_session) AS missing_session,
    count(*) FILTER (ts IS NULL) AS bad_time,
    count(*) FILTER (ts IS NOT NULL AND action_date IS DISTINCT FROM left(action_time, 10)) AS date_mismatch,
    count(*) FILTER (len(list_filter([nullif(click_category_id, -1)::VARCHAR, order_category_ids, pay_category_ids],
      lambda ids: regexp_matches(ids, '[^\x00-\x20]'))) >= 2) AS mixed_kinds,
    count(*) FILTER (len(list_filter([order_category_ids, order_product_ids, pay_category_ids, pay_product_ids],
      lambda ids: NOT regexp_full_match(ids, '[\x00-\x20]*|\d+(,\d+)*'))) > 0) AS bad_id_list,
    count(*) FILTER (user_id <> -1 AND user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
    count(*) FILTER (click_product_id <> -1
      AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
    count(*) FILTER (city_id <> -1 AND city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
  FROM actions
) UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE total_rows)))
