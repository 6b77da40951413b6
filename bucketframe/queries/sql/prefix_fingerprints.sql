SELECT bucket_name, left(object_key, 2) AS key_prefix, count(*) AS n_objects,
       bit_xor(('0x' || left(md5(object_key), 15))::BIGINT) AS fingerprint
FROM $keys GROUP BY ALL
