WITH coverage AS (
    SELECT bucket_name, width_rank, style AS prefix_style, length(alphabet) * length(alphabet) AS n_prefixes,
           count(*) FILTER ($covered) AS n_covered, count(*) FILTER ($in_scope) AS n_reachable, count(*) AS n_keys
    FROM $keys, $styles GROUP BY ALL
)
SELECT bucket_name, prefix_style, n_prefixes, n_covered, n_keys - n_reachable AS n_unreachable
FROM coverage WHERE n_covered = n_reachable
QUALIFY row_number() OVER (PARTITION BY bucket_name ORDER BY width_rank) = 1
