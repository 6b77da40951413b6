WITH planned AS (
    SELECT fill_id, key_prefix, count(object_key) AS n_existing,
           ((greatest(object_count, 0)::HUGEINT + n_prefixes - 1) // n_prefixes)::BIGINT AS quota
    FROM fill_requests f JOIN $prefixes ON style = lower(coalesce(prefix_style, 'all'))
    LEFT JOIN $keys k ON k.bucket_name = f.bucket_name AND left(object_key, 2) = key_prefix
    WHERE object_count IS NOT NULL AND object_size >= 4
    GROUP BY ALL
)
SELECT fill_id, key_prefix, quota, n_existing, greatest(quota - n_existing, 0) AS to_create FROM planned
