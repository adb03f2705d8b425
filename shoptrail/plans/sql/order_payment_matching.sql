SELECT o.session_id, o.ts AS ordered_at, o.product_id, min(p.ts) AS paid_at,
  date_diff('second', o.ts, min(p.ts)) AS seconds_to_pay
FROM product_mentions o LEFT JOIN (SELECT * FROM product_mentions WHERE kind = 'pay') p
  ON p.session_id = o.session_id AND p.product_id = o.product_id AND p.ts >= o.ts
WHERE o.kind = 'order' AND o.has_session AND o.ts IS NOT NULL GROUP BY o.session_id, o.ts, o.product_id
