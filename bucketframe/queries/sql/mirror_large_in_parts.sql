SELECT object_key, o.n_bytes, o.body_md5, o.meta,
       NOT coalesce(o.body = d.body AND o.metadata = d.metadata, false) AS copied,
       CASE WHEN copied AND o.size_bytes > 256 THEN greatest((o.n_bytes + 255) // 256, 1) ELSE 0 END AS n_parts
FROM $origin o LEFT JOIN $dest d USING (object_key) WHERE o.in_scope
UNION ALL
SELECT object_key, n_bytes, body_md5, meta, false, 0 FROM $dest WHERE NOT in_scope
