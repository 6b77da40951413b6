SELECT object_key, 'copy' AS action_type, 'planned' AS status, size_bytes,
       (SELECT count(*) FROM origin_objects WHERE $in_scope) AS n_origin,
       (SELECT count(*) FROM dest_objects WHERE $in_scope) AS n_dest
FROM $missing
