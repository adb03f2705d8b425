SELECT day, ad_id, count(*) AS click_count, count(*) FILTER (banned) AS blacklisted_count,
  count(DISTINCT (ms, area, city, user_id)) FILTER (NOT banned) AS billable_count,
  click_count - blacklisted_count - billable_count AS repeat_count
FROM (SELECT *, user_id IN (SELECT user_id FROM blacklist) AS banned FROM clicks) GROUP BY day, ad_id
