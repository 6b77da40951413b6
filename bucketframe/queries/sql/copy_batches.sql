WITH missing AS (
    SELECT rule_id, object_key, size_bytes,
           sum(size_bytes) OVER (PARTITION BY rule_id ORDER BY object_key) - size_bytes AS bytes_before
    FROM $rules r JOIN $sized o ON o.bucket_name = r.origin_bucket
    WHERE $covered
      AND NOT EXISTS (SELECT 1 FROM listings d WHERE d.bucket_name = r.dest_bucket AND d.object_key = o.object_key)
)
SELECT rule_id, (bytes_before // 1073741824)::BIGINT AS batch_no, min(object_key) AS first_key,
       max(object_key) AS last_key, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
FROM missing GROUP BY ALL
