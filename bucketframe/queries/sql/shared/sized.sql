SELECT bucket_name, object_key, coalesce(max(size_bytes), 0) AS size_bytes, count(*) AS n_entries
FROM listings GROUP BY ALL
