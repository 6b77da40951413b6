SELECT 'origin_objects' AS bucket_name, object_key, size_bytes FROM origin_objects
UNION ALL SELECT 'dest_objects', object_key, size_bytes FROM dest_objects
UNION ALL SELECT 'test_objects', object_key, size_bytes FROM test_objects
