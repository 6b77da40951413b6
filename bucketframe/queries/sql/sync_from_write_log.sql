WITH daily AS (
    SELECT (written_at AT TIME ZONE 'UTC')::DATE AS pass_date, object_key, write_id, body,
           $metadata AS metadata, $meta AS meta, count(*) OVER (PARTITION BY pass_date, object_key) AS n_writes
    FROM origin_writes WHERE $in_scope
    QUALIFY row_number() OVER (PARTITION BY pass_date, object_key ORDER BY written_at DESC, write_id DESC) = 1
), compared AS (
    SELECT w.*, coalesce(lag(w.body) OVER by_date, d.body) AS old_body,
           coalesce(lag(w.metadata) OVER by_date, d.metadata) AS old_metadata
    FROM daily w LEFT JOIN $synced_dest d USING (object_key)
    WINDOW by_date AS (PARTITION BY object_key ORDER BY pass_date)
)
SELECT pass_date, object_key, write_id, n_writes,
       CASE WHEN old_body IS NULL THEN 'created' WHEN old_body = body AND old_metadata = metadata THEN 'unchanged'
            ELSE 'replaced' END AS change,
       md5(body) AS body_md5, meta
FROM compared
