SELECT entry_id, run_id, bucket_name, object_key, CASE WHEN dry_run THEN 'dry_run' ELSE 'no_copy' END AS reason
FROM $entries d
WHERE job_name = 'sync' AND action_type = 'delete' AND status = 'ok'
  AND (dry_run OR NOT EXISTS (
      SELECT 1 FROM $copies c
      WHERE c.bucket_name = d.bucket_name AND c.dest_bucket = d.dest_bucket AND c.object_key = d.object_key
        AND epoch_us(c.started_at) + 1000 * coalesce(c.duration_ms, 0) <= epoch_us(d.started_at)))
