WITH active AS (
  SELECT user_id, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) AS cohort_day
  FROM actions WHERE ts IS NOT NULL AND user_id <> -1
), cohorts AS (
  SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(DISTINCT user_id) AS active_users, cohort_size,
  active_users / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_day) GROUP BY cohort_day, day, cohort_size
