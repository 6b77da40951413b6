SELECT dest_bucket, object_key, count(DISTINCT origin_bucket) AS n_origins, count(DISTINCT content_md5) AS n_contents,
       EXISTS (SELECT 1 FROM listings d WHERE d.bucket_name = dest_bucket AND d.object_key = o.object_key) AS in_dest
FROM $rules JOIN $latest o ON o.bucket_name = origin_bucket
WHERE $covered AND content_md5 IS NOT NULL
GROUP BY dest_bucket, o.object_key HAVING n_contents > 1
