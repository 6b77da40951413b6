SELECT run_id, action_type, count(*) FILTER (status = 'ok') AS n_done, count(*) FILTER (status = 'failed') AS n_failing,
       coalesce(sum(size_bytes) FILTER (status = 'ok'), 0)::BIGINT AS done_bytes, max(started_at) AS last_started_at
FROM (SELECT * FROM transfer_log WHERE status IN ('ok', 'failed')
      QUALIFY row_number() OVER (PARTITION BY run_id, action_type, object_key ORDER BY started_at DESC, entry_id DESC) = 1)
GROUP BY ALL
