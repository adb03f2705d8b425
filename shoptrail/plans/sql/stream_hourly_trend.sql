SELECT epoch_ms((ms // 600000 + slide) * 600000) AS window_end, ad_id, count(*) AS click_count,
  count(*) FILTER (slide = 1) AS latest_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS slide FROM clicks) GROUP BY window_end, ad_id
