SELECT object_key, CASE WHEN o.body IS NULL THEN 'failed' ELSE 'ok' END AS status,
       coalesce(o.n_bytes, d.n_bytes) AS n_bytes, coalesce(o.body_md5, d.body_md5) AS body_md5,
       coalesce(o.meta, d.meta) AS meta
FROM (SELECT DISTINCT object_key FROM key_requests WHERE object_key IS NOT NULL)
LEFT JOIN $origin o USING (object_key) LEFT JOIN $dest d USING (object_key)
