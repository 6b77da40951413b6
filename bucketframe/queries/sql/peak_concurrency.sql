WITH requests AS (
    SELECT * FROM $entries WHERE known_run AND status IN ('ok', 'failed') AND duration_ms > 0
), steps AS (
    SELECT target_bucket, started_at AS instant, 1 AS step FROM requests
    UNION ALL SELECT target_bucket, started_at + to_milliseconds(duration_ms), -1 FROM requests
)
SELECT target_bucket, count(*) OVER (PARTITION BY target_bucket) // 2 AS n_requests, level::BIGINT AS peak, instant AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY target_bucket ORDER BY instant) AS level FROM steps)
QUALIFY row_number() OVER (PARTITION BY target_bucket ORDER BY level DESC, instant) = 1
