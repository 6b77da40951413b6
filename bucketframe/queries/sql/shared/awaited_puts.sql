SELECT DISTINCT event_id, bucket_name, dest_bucket, object_key, event_time
FROM object_events JOIN $pairs ON origin_bucket = bucket_name WHERE event_type = 'put'
