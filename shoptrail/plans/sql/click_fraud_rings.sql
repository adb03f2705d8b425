WITH RECURSIVE moments AS (
  SELECT DISTINCT ad_id, area, city, ms // 1000 AS moment, user_id FROM clicks
), links AS MATERIALIZED (
  SELECT a.user_id, b.user_id AS partner FROM moments a JOIN moments b USING (ad_id, area, city, moment)
  WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 5
), connected AS (
  SELECT user_id, partner FROM links
  UNION SELECT c.user_id, l.partner FROM connected c JOIN links l ON l.user_id = c.partner
)
SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size,
  count(*) FILTER (partner IN (SELECT user_id FROM banned_users)) AS banned_members
FROM connected GROUP BY user_id
