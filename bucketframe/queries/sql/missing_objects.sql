SELECT rule_id, object_key, size_bytes
FROM $rules r JOIN listings o ON o.bucket_name = r.origin_bucket
WHERE $covered
  AND NOT EXISTS (SELECT 1 FROM listings d WHERE d.bucket_name = r.dest_bucket AND d.object_key = o.object_key)
