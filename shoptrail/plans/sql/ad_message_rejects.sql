SELECT record_id, arrived_at, message, coalesce(len(fields), 0)::INT AS field_count,
  CASE WHEN field_count = 0 THEN 'empty' WHEN field_count < 5 THEN 'too_few_fields' ELSE 'bad_timestamp' END
    AS reason
FROM messages WHERE NOT is_click
