SELECT object_key,
       CASE WHEN d.body IS NULL THEN 'origin_only' WHEN o.body IS NULL THEN 'dest_only'
            WHEN o.n_bytes <> d.n_bytes THEN 'size_differs' WHEN o.body <> d.body THEN 'content_differs'
            WHEN o.metadata <> d.metadata THEN 'metadata_differs' ELSE 'same' END AS verdict,
       o.n_bytes AS origin_bytes, d.n_bytes AS dest_bytes
FROM $origin o FULL JOIN $dest d USING (object_key)
