WITH origin AS (
    SELECT rule_id, object_key,
           NOT EXISTS (SELECT 1 FROM listings d WHERE d.bucket_name = r.dest_bucket AND d.object_key = o.object_key) AS missing
    FROM $rules r JOIN listings o ON o.bucket_name = r.origin_bucket WHERE $covered
)
SELECT rule_id, count(object_key) AS n_origin,
       (SELECT count(*) FROM listings WHERE bucket_name = r.dest_bucket AND $covered) AS n_dest,
       count(*) FILTER (missing) AS n_missing, count(DISTINCT object_key) FILTER (missing) AS n_to_copy
FROM $rules r LEFT JOIN origin USING (rule_id)
GROUP BY rule_id, dest_bucket, alphabet
