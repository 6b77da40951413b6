-- The digest is that of the test body of 1,024 bytes; DuckDB has no CRC-32 to build it with.
WITH counted AS (
    SELECT key_prefix, (SELECT (2 * count(*) + 255) // 256 FROM test_objects) AS quota, count(object_key) AS n_before
    FROM $prefixes LEFT JOIN test_objects ON left(object_key, 2) = key_prefix
    WHERE style = 'hex' GROUP BY key_prefix
)
SELECT *, greatest(quota - n_before, 0) AS n_created, greatest(quota, n_before) AS n_after,
       CASE WHEN quota > n_before THEN 'b92a48885308afbf1aa933c0eace38c7' END AS created_md5
FROM counted
