SELECT epoch_ms(ms // 10000 * 10000) AS bucket_start, count(*) AS click_count FROM clicks GROUP BY ALL
