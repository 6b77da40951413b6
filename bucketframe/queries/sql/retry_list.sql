WITH attempts AS (
    SELECT *, row_number() OVER latest_first AS age, count(*) FILTER (status = 'ok') OVER latest_first AS n_later_ok
    FROM $entries WHERE known_run AND status IN ('ok', 'failed')
    WINDOW latest_first AS (PARTITION BY bucket_name, dest_bucket, action_type, object_key
                            ORDER BY started_at DESC, entry_id DESC)
)
SELECT max(entry_id) FILTER (age = 1) AS entry_id, bucket_name, dest_bucket, action_type, object_key,
       count(*) AS n_failures, max(error_text) FILTER (age = 1) AS error_text
FROM attempts WHERE n_later_ok = 0 GROUP BY ALL
