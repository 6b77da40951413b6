SELECT bucket_name, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) FILTER (event_type = 'put') AS n_puts,
       count(*) FILTER (event_type = 'delete') AS n_deletes,
       coalesce(sum(size_bytes) FILTER (event_type = 'put'), 0)::BIGINT AS put_bytes,
       count(*) FILTER (published_at > event_time + INTERVAL 10 MINUTE) AS n_late
FROM (SELECT DISTINCT * FROM object_events) WHERE event_type IN ('put', 'delete')
GROUP BY ALL
