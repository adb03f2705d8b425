SELECT category_id, kind AS action_kind, count(*) AS mentions FROM category_mentions WHERE in_period GROUP BY ALL
