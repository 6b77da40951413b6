WITH curves AS (
    SELECT origin_bucket, dest_bucket, n_tasks, count(*) AS n_intervals,
           1000 * sum(n_copied) / sum(duration_ms) AS objects_per_sec,
           coalesce(sum(n_server_errors) / nullif(sum(n_copied + n_server_errors), 0), 0) AS error_rate
    FROM (SELECT DISTINCT * FROM sync_samples)
    WHERE duration_ms > 0 AND n_tasks + n_copied + n_server_errors IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, max(objects_per_sec) FILTER (error_rate <= 0.01) OVER (PARTITION BY origin_bucket, dest_bucket) AS best
    FROM curves
)
SELECT * EXCLUDE (best),
       n_tasks = coalesce(min(n_tasks) FILTER (error_rate <= 0.01 AND objects_per_sec >= 0.95 * best) OVER pair,
                          arg_min(n_tasks, (error_rate, n_tasks)) OVER pair) AS recommended
FROM rated
WINDOW pair AS (PARTITION BY origin_bucket, dest_bucket)
