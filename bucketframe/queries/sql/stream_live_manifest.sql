SELECT bucket_name, object_key, event_id, size_bytes, content_md5, event_time
FROM $deciding_events WHERE event_type = 'put'
