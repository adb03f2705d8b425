WITH baskets AS MATERIALIZED (
  SELECT row_number() OVER () AS basket, order_product_ids AS ids
  FROM (SELECT DISTINCT session_id, action_time, order_product_ids FROM actions WHERE kind = 'order')
), items AS (
  SELECT *, count(*) OVER (PARTITION BY item) AS n
  FROM (SELECT DISTINCT basket, unnest(string_split(ids, ',')) AS item FROM baskets)
  WHERE regexp_matches(item, '[^\x00-\x20]')
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b,
  count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 3
