-- The views that every statement in this folder may use. The dialect is DuckDB's.
WITH actions AS NOT MATERIALIZED (
  SELECT *,
    CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND action_time >= '0001' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
    coalesce(regexp_matches(session_id, '[^\x00-\x20]'), false) AS has_session,
    coalesce(action_date BETWEEN '2025-03-04' AND '2025-03-15', false) AS in_period,
    lower(nullif(regexp_replace(search_keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS keyword,
    CASE WHEN click_category_id <> -1 THEN 'click'
         WHEN regexp_matches(order_category_ids, '[^\x00-\x20]') THEN 'order'
         WHEN regexp_matches(pay_category_ids, '[^\x00-\x20]') THEN 'pay'
         WHEN regexp_matches(search_keyword, '[^\x00-\x20]') THEN 'search'
         ELSE 'other' END AS kind
  FROM user_visit_action
), session_actions AS NOT MATERIALIZED (
  SELECT * FROM actions WHERE has_session AND ts IS NOT NULL
), steps AS (
  SELECT session_id, ts, page_id AS from_page, lead(page_id) OVER w AS to_page,
    epoch_ms(lead(ts) OVER w) - epoch_ms(ts) AS dwell_ms, row_number() OVER w AS step_no
  FROM session_actions WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
), period_steps AS (
  SELECT session_id, page_id AS from_page, lead(page_id) OVER w AS to_page,
    epoch_ms(lead(ts) OVER w) - epoch_ms(ts) AS dwell_ms
  FROM session_actions WHERE in_period WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
  QUALIFY to_page IS NOT NULL
), category_mentions AS (
  SELECT * FROM (
    SELECT action_date, in_period, session_id, has_session, ts, kind,
      unnest(string_split(CASE kind WHEN 'click' THEN click_category_id::VARCHAR
        WHEN 'order' THEN order_category_ids WHEN 'pay' THEN pay_category_ids END, ',')) AS category_id
    FROM actions)
  WHERE regexp_matches(category_id, '[^\x00-\x20]')
), product_mentions AS (
  SELECT * FROM (
    SELECT session_id, has_session, ts, kind,
      unnest(string_split(CASE kind WHEN 'click' THEN click_product_id::VARCHAR
        WHEN 'order' THEN order_product_ids WHEN 'pay' THEN pay_product_ids END, ',')) AS product_id
    FROM actions)
  WHERE regexp_matches(product_id, '[^\x00-\x20]')
), period_categories AS (
  SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
  FROM category_mentions WHERE in_period GROUP BY category_id
), conditions AS (
  SELECT condition_id,
    CASE WHEN regexp_matches(doc ->> 'startDate', '[^\x00-\x20]') THEN doc ->> 'startDate' END AS start_date,
    CASE WHEN regexp_matches(doc ->> 'endDate', '[^\x00-\x20]') THEN doc ->> 'endDate' END AS end_date,
    doc ->> 'targetPageFlow' AS page_flow
  FROM (SELECT condition_id, CASE WHEN json_valid(params) THEN params END::JSON AS doc FROM job_conditions)
  WHERE json_type(doc) = 'OBJECT'
), messages AS NOT MATERIALIZED (
  SELECT *, string_split(nullif(regexp_replace(message, ' +$', ''), ''), ' ') AS fields,
    coalesce(len(fields) >= 5 AND regexp_full_match(fields[1], '\d{1,13}'), false) AS is_click
  FROM ads_log
), clicks AS (
  SELECT record_id, arrived_at, try_cast(fields[1] AS BIGINT) AS ms, epoch_ms(ms) AS clicked_at,
    clicked_at::DATE AS day, fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
  FROM messages WHERE is_click
), user_ad_days AS (
  SELECT day, ad_id, user_id, count(*) AS click_count FROM clicks GROUP BY ALL
), blacklist AS (
  SELECT user_id FROM banned_users UNION SELECT user_id FROM user_ad_days WHERE click_count >= 100
), counted_clicks AS (
  -- A user's clicks count up to the end of the five seconds of arrival in which they reach the limit.
  SELECT * FROM (
    SELECT *, epoch_us(arrived_at) // 5000000 AS tick,
      count(*) OVER (PARTITION BY day, ad_id, user_id ORDER BY tick) AS so_far
    FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users))
  QUALIFY tick <= coalesce(min(tick) FILTER (so_far >= 100) OVER (PARTITION BY user_id), tick)
), ranked_ads AS (
  SELECT day, area, ad_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id)::INT AS rank
  FROM clicks GROUP BY day, area, ad_id QUALIFY rank <= 3
), top_ads AS (
  SELECT day, area,
    '{' || string_agg(to_json(ad_id)::VARCHAR || ':' || click_count, ',' ORDER BY rank) || '}' AS top_ads_json
  FROM ranked_ads GROUP BY day, area
), accounts AS (
  SELECT user_id, nullif(lower(trim(gender, ' ')), '') AS gender,
    nullif(lower(trim(professional, ' ')), '') AS professional,
    CASE WHEN age BETWEEN 1 AND 119 THEN (age // 10 * 10)::VARCHAR END AS age_group
  FROM user_info
)
