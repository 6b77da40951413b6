WITH failures AS (
    SELECT *, coalesce(started_at - lag(started_at) OVER (PARTITION BY target_bucket ORDER BY started_at, entry_id)
                       > INTERVAL 60 SECOND, true) AS starts_burst
    FROM $entries WHERE known_run AND status = 'failed'
), numbered AS (
    SELECT *, sum(starts_burst::INT) OVER (PARTITION BY target_bucket ORDER BY started_at, entry_id) AS burst FROM failures
)
SELECT target_bucket, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_failures,
       count(DISTINCT object_key) AS n_objects
FROM numbered GROUP BY target_bucket, burst HAVING count(*) >= 3
