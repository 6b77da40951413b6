WITH asked AS (SELECT DISTINCT object_key, true AS asked FROM key_requests WHERE $in_scope)
SELECT object_key,
       CASE WHEN d.body IS NULL THEN 'copied' WHEN a.asked IS NULL THEN 'untouched' WHEN o.body IS NULL THEN 'deleted'
            WHEN o.body = d.body AND o.metadata = d.metadata THEN 'untouched' ELSE 'replaced' END AS change,
       CASE WHEN change = 'untouched' THEN d.body_md5 ELSE o.body_md5 END AS body_md5,
       len(CASE WHEN change = 'untouched' THEN d.metadata ELSE o.metadata END)::INT AS n_meta
FROM asked a LEFT JOIN $origin o USING (object_key) FULL JOIN $dest d USING (object_key)
WHERE o.body IS NOT NULL OR d.body IS NOT NULL
