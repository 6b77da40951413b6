SELECT origin_bucket, dest_bucket, o.object_key,
       (row_number() OVER (PARTITION BY origin_bucket, dest_bucket ORDER BY md5(o.object_key), o.object_key))::INT AS pick,
       count(*) OVER (PARTITION BY origin_bucket, dest_bucket) AS n_candidates
FROM $pairs JOIN $keys o ON o.bucket_name = origin_bucket
JOIN $keys d ON d.bucket_name = dest_bucket AND d.object_key = o.object_key
QUALIFY pick <= 100
