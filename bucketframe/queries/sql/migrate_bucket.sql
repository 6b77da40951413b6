SELECT object_key,
       CASE WHEN o.body IS NULL THEN 'dest_only' WHEN NOT o.in_scope THEN 'out_of_scope' WHEN d.copied THEN 'moved'
            WHEN o.body = d.body THEN 'already_there' ELSE 'conflict' END AS outcome,
       CASE WHEN outcome IN ('out_of_scope', 'conflict') THEN o.body_md5 END AS origin_md5, d.body_md5 AS dest_md5
FROM $origin o FULL JOIN $synced_dest d USING (object_key)
