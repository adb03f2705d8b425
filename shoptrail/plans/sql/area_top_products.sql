WITH by_city AS (
  SELECT area, click_product_id AS product_id, city_id, city_name, count(*) AS n
  FROM actions JOIN city_info USING (city_id) WHERE click_product_id <> -1 AND area IS NOT NULL GROUP BY ALL
)
SELECT area, product_id, product_name, sum(n)::BIGINT AS click_count,
  row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id)::INT AS rank,
  first(city_name ORDER BY n DESC, city_id) AS top_city, max(n) / click_count AS top_city_share
FROM by_city LEFT JOIN product_info USING (product_id) GROUP BY area, product_id, product_name QUALIFY rank <= 3
