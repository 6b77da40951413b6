SELECT o.object_key, octet_length(o.body) AS n_bytes, count(*) AS n_matches, min(d.object_key) AS dest_key
FROM origin_objects o JOIN dest_objects d ON d.body = o.body
WHERE octet_length(o.body) > 0 AND o.object_key NOT IN (SELECT object_key FROM dest_objects)
GROUP BY ALL
