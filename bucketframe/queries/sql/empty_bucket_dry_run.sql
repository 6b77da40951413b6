SELECT object_key, 'delete' AS action_type, 'planned' AS status, size_bytes, true AS still_there
FROM test_objects WHERE regexp_matches(object_key, '^[0-9a-f]{2}')
