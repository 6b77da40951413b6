SELECT * FROM object_events WHERE event_type IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY event_time DESC, event_id DESC) = 1
