WITH placed AS (
  SELECT unnest(['gender', 'professional', 'age']) AS dimension,
    coalesce(unnest([gender, professional, age_group]), 'unknown') AS segment,
    click_category_id::VARCHAR AS category_id
  FROM actions LEFT JOIN accounts USING (user_id) WHERE kind = 'click'
)
SELECT dimension, segment, category_id, count(*) AS click_count,
  row_number() OVER (PARTITION BY dimension, segment ORDER BY click_count DESC, category_id)::INT AS rank,
  click_count / sum(click_count) OVER (PARTITION BY dimension, segment) AS share
FROM placed GROUP BY dimension, segment, category_id QUALIFY rank <= 10
