SELECT object_key, size_bytes, body, modified_at, octet_length(body) AS n_bytes, md5(body) AS body_md5,
       $metadata AS metadata, $meta AS meta, $in_scope AS in_scope
FROM dest_objects
