WITH RECURSIVE baskets AS MATERIALIZED (
  SELECT row_number() OVER () AS basket, order_category_ids AS ids
  FROM (SELECT DISTINCT session_id, action_time, order_category_ids FROM actions WHERE kind = 'order')
), items AS MATERIALIZED (
  SELECT DISTINCT * FROM (SELECT basket, unnest(string_split(ids, ',')) AS item FROM baskets)
  WHERE regexp_matches(item, '[^\x00-\x20]')
), total AS MATERIALIZED (
  SELECT count(DISTINCT basket) FROM items
), held AS (
  SELECT DISTINCT basket, []::VARCHAR[] AS members FROM items
  UNION ALL
  SELECT basket, list_append(members, item) FROM held JOIN items USING (basket)
  WHERE len(members) = 0 OR item > members[-1]
  QUALIFY count(*) OVER (PARTITION BY members, item) * 500 >= greatest(2500, (FROM total))
)
SELECT array_to_string(members, ',') AS categories, len(members)::INT AS set_size, count(*) AS basket_count,
  count(*) / (FROM total) AS support
FROM held WHERE len(members) > 1 GROUP BY members
