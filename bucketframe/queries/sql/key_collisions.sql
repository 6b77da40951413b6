WITH folded AS (
    SELECT *, 'case' AS fold,
           translate(object_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_key FROM $keys
    UNION ALL SELECT *, 'unicode', nfc_normalize(object_key) FROM $keys
    UNION ALL SELECT *, 'last_segment', string_split(object_key, '/')[-1] FROM $keys
)
SELECT bucket_name, fold, folded_key, count(*) AS n_keys, min(object_key) AS first_key, max(object_key) AS last_key
FROM folded WHERE folded_key <> '' GROUP BY ALL HAVING count(*) > 1
