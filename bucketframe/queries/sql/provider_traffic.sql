SELECT make_timestamp(epoch_us(started_at))::DATE AS utc_date, coalesce(lower(o.cloud), 'unknown') AS origin_cloud,
       coalesce(lower(d.cloud), 'unknown') AS dest_cloud, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'failed') AS n_failed,
       coalesce(sum(size_bytes) FILTER (status = 'ok'), 0)::BIGINT AS ok_bytes, n_failed / count(*) AS failure_rate
FROM $entries e LEFT JOIN bucket_configs o ON o.bucket_name = e.bucket_name
LEFT JOIN bucket_configs d ON d.bucket_name = e.dest_bucket
WHERE action_type = 'copy' AND status IN ('ok', 'failed')
GROUP BY 1, 2, 3
