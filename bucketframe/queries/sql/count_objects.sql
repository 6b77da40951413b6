SELECT bucket_name, coalesce(sum(n_entries), 0)::BIGINT AS n_entries, count(object_key) AS n_objects,
       count(*) FILTER ($in_scope) AS n_in_scope, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM $sized FULL JOIN bucket_configs USING (bucket_name)
GROUP BY bucket_name
