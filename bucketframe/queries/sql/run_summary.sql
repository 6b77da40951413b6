SELECT run_id, action_type, status, count(*) AS n_entries, count(DISTINCT object_key) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       CASE WHEN ended_at > launched_at
            THEN n_objects * 1000000 // (epoch_us(ended_at) - epoch_us(launched_at)) END AS objects_per_sec
FROM $entries GROUP BY run_id, action_type, status, launched_at, ended_at
