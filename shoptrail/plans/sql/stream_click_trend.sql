SELECT epoch_ms((epoch_us(arrived_at) // 10000000 + slide) * 10000) AS window_end,
  epoch_ms(ms // 10000 * 10000) AS bucket_start, count(*) AS click_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS slide FROM clicks) GROUP BY ALL
