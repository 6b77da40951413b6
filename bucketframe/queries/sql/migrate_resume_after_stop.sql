SELECT 'origin' AS side, object_key, o.body_md5, o.meta
FROM $origin o LEFT JOIN $synced_dest d USING (object_key) WHERE NOT o.in_scope OR o.body <> d.body
UNION ALL SELECT 'dest', object_key, body_md5, meta FROM $synced_dest
