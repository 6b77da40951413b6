SELECT object_key, count(*) AS n_requests, n_bytes IS NOT NULL AS found, n_bytes, body_md5, meta
FROM key_requests LEFT JOIN $origin USING (object_key) WHERE object_key IS NOT NULL GROUP BY ALL
