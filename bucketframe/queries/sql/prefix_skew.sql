SELECT bucket_name, (row_number() OVER (PARTITION BY bucket_name ORDER BY n_objects DESC, key_prefix))::INT AS place,
       key_prefix, n_objects, total_bytes, n_objects / sum(n_objects) OVER (PARTITION BY bucket_name) AS share,
       count(*) OVER (PARTITION BY bucket_name) AS n_prefixes_used
FROM (SELECT bucket_name, left(object_key, 2) AS key_prefix, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
      FROM $sized WHERE $in_scope GROUP BY ALL)
QUALIFY place <= 5
