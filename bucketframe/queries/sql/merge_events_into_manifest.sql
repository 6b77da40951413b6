WITH listed AS $latest, applied AS (
    SELECT e.* FROM $deciding_events e LEFT JOIN listed l USING (bucket_name, object_key)
    WHERE l.modified_at IS NULL OR e.event_time >= l.modified_at
)
SELECT bucket_name, object_key, size_bytes, content_md5, modified_at
FROM listed ANTI JOIN applied USING (bucket_name, object_key)
UNION ALL
SELECT bucket_name, object_key, size_bytes, content_md5, event_time FROM applied WHERE event_type = 'put'
