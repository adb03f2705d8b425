SELECT ts::DATE AS day, from_page, to_page, count(*) AS hop_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_hop_ms
FROM steps WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY day, from_page, to_page
