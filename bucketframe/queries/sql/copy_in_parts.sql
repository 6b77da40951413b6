SELECT object_key, (first_byte // 256 + 1)::INT AS part_no, first_byte, least(256, n_bytes - first_byte) AS n_bytes,
       md5(body[first_byte + 1:first_byte + 256]) AS part_md5, body_md5, meta
FROM (SELECT *, unnest(range(0, greatest(n_bytes, 1), 256)) AS first_byte FROM $missing)
