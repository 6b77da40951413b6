SELECT object_key,
       CASE WHEN o.body IS NULL THEN 'untouched' WHEN d.body IS NULL THEN 'created' ELSE 'overwritten' END AS change,
       coalesce(o.n_bytes, d.n_bytes) AS n_bytes, coalesce(o.body_md5, d.body_md5) AS body_md5,
       coalesce(o.meta, d.meta) AS meta
FROM $origin o FULL JOIN $dest d USING (object_key)
