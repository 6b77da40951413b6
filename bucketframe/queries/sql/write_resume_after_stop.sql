SELECT object_key, 1::BIGINT AS n_puts, n_bytes, body_md5, meta FROM $origin
UNION ALL
SELECT object_key, 0, n_bytes, body_md5, meta FROM $dest ANTI JOIN origin_objects USING (object_key)
