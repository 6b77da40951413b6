SELECT event_id, p.dest_bucket, min(started_at) AS copied_at,
       (epoch_us(min(started_at)) - epoch_us(event_time)) // 1000 AS lag_ms
FROM $awaited_puts p LEFT JOIN $copies c
  ON c.bucket_name = p.bucket_name AND c.dest_bucket = p.dest_bucket AND c.object_key = p.object_key
 AND c.started_at >= p.event_time
GROUP BY event_id, p.dest_bucket, event_time
