SELECT page_id, count(*) AS visit_count FROM actions WHERE in_period AND page_id BETWEEN 1 AND 7 GROUP BY ALL
