WITH hours AS (
  SELECT ad_id, hour, sum(n)::BIGINT AS click_count, max(n) AS top_user
  FROM (SELECT ad_id, ms // 3600000 AS hour, user_id, count(*) AS n FROM clicks GROUP BY ALL) GROUP BY ALL
), compared AS (
  SELECT *, (SELECT coalesce(sum(click_count), 0) FROM hours e
    WHERE e.ad_id = h.ad_id AND e.hour BETWEEN h.hour - 24 AND h.hour - 1) AS earlier
  FROM hours h WHERE click_count >= 20
)
SELECT ad_id, epoch_ms(hour * 3600000) AS hour_start, click_count, earlier / 24 AS baseline,
  top_user / click_count AS top_user_share
FROM compared WHERE click_count * 24 >= earlier * 5
