SELECT 'origin' AS side, object_key, n_bytes, body_md5, meta FROM $origin WHERE NOT in_scope
UNION ALL SELECT 'dest', object_key, n_bytes, body_md5, meta FROM $synced_dest
