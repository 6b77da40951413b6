SELECT b.bucket_name, key_prefix, count(object_key) AS n_objects
FROM (SELECT DISTINCT bucket_name, 'all' AS style FROM listings) b JOIN $prefixes USING (style)
LEFT JOIN $keys k ON k.bucket_name = b.bucket_name AND left(object_key, 2) = key_prefix
GROUP BY ALL
