SELECT origin_bucket, dest_bucket, left(object_key, 2) AS key_prefix,
       count(*) FILTER (bucket_name = origin_bucket) AS n_origin, count(*) FILTER (bucket_name = dest_bucket) AS n_dest
FROM $pairs JOIN $keys ON bucket_name IN (origin_bucket, dest_bucket)
GROUP BY ALL HAVING n_origin <> n_dest OR count(DISTINCT object_key) <> n_origin
