SELECT object_key,
       CASE WHEN NOT o.in_scope THEN 'out_of_scope' WHEN d.copied THEN 'copied' ELSE 'present' END AS outcome,
       d.body_md5, d.meta
FROM $origin o LEFT JOIN $synced_dest d USING (object_key)
