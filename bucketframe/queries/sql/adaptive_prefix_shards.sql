WITH keys AS (
    SELECT *, greatest(10, (count(*) OVER (PARTITION BY bucket_name) + 499) // 500) AS key_limit FROM $keys
), prefixes AS (
    SELECT *, count(*) OVER (PARTITION BY bucket_name, left(object_key, n)) AS n_keys
    FROM (SELECT *, unnest(range(2, length(object_key) + 1)) AS n FROM keys)
), shortest AS (
    SELECT bucket_name, object_key, min(n) AS n FROM prefixes WHERE n_keys <= key_limit GROUP BY ALL
)
SELECT bucket_name, coalesce(left(object_key, n), object_key) AS shard, count(*) AS n_objects, n IS NULL AS exact_key
FROM keys LEFT JOIN shortest USING (bucket_name, object_key)
GROUP BY ALL
