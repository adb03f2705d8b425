WITH lengths AS (
  SELECT unnest(['actions', 'seconds']) AS measure,
    unnest([count(*), date_diff('second', min(ts), max(ts))]) AS amount, bool_or(kind = 'order') AS ordered
  FROM session_actions GROUP BY session_id
)
SELECT measure, CASE amount WHEN 0 THEN 0 ELSE 1::BIGINT << floor(log2(amount))::INT END AS band_start,
  count(*) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share,
  count(*) FILTER (ordered) AS ordering_sessions
FROM lengths GROUP BY measure, band_start
