SELECT object_key, CASE WHEN in_scope THEN 'deleted' ELSE 'kept' END AS status,
       CASE WHEN NOT in_scope THEN body_md5 END AS body_md5
FROM $origin
