SELECT object_key,
       CASE WHEN d.body IS NULL THEN 'copied' WHEN NOT d.in_scope THEN 'untouched' WHEN o.body IS NULL THEN 'deleted'
            WHEN o.body = d.body AND o.metadata = d.metadata THEN 'untouched' ELSE 'replaced' END AS change,
       CASE WHEN change = 'untouched' THEN d.body_md5 ELSE o.body_md5 END AS body_md5,
       len(CASE WHEN change = 'untouched' THEN d.metadata ELSE o.metadata END)::INT AS n_meta
FROM (SELECT * FROM $origin WHERE in_scope) o FULL JOIN $dest d USING (object_key)
