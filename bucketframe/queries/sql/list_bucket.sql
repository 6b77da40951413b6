SELECT object_key, left(object_key, 2) AS key_prefix, size_bytes FROM origin_objects WHERE $in_scope
