SELECT
  CASE WHEN regexp_full_match(action_date, '\d{4}-\d\d-\d\d') AND action_date >= '0001'
    THEN try_cast(action_date AS DATE) END AS action_date,
  nullif(user_id, -1) AS user_id,
  CASE WHEN has_session THEN session_id END AS session_id,
  page_id,
  ts AS action_time,
  CASE WHEN keyword IS NOT NULL THEN search_keyword END AS search_keyword,
  nullif(click_category_id, -1) AS click_category_id,
  nullif(click_product_id, -1) AS click_product_id,
  CASE WHEN regexp_matches(COLUMNS('(.*_ids)'), '[^\x00-\x20]')
    THEN list_filter(string_split(COLUMNS('(.*_ids)'), ','), lambda id: regexp_matches(id, '[^\x00-\x20]'))
  END AS '\1',
  nullif(city_id, -1) AS city_id,
  kind AS action_kind
FROM actions
