SELECT object_key,
       CASE WHEN requested IS NULL THEN 'kept' WHEN body IS NULL THEN 'absent' ELSE 'deleted' END AS outcome,
       CASE WHEN requested IS NULL THEN body_md5 END AS body_md5
FROM (SELECT DISTINCT object_key, true AS requested FROM key_requests WHERE object_key IS NOT NULL)
FULL JOIN $dest USING (object_key)
