SELECT event_id, dest_bucket, bucket_name, object_key, event_time + INTERVAL 1 HOUR AS due_at
FROM $awaited_puts p
WHERE NOT EXISTS (
    SELECT 1 FROM $copies c
    WHERE c.bucket_name = p.bucket_name AND c.dest_bucket = p.dest_bucket AND c.object_key = p.object_key
      AND c.started_at BETWEEN p.event_time AND p.event_time + INTERVAL 1 HOUR)
