WITH o AS (SELECT object_key, entry[1] AS meta_name, entry[2] AS origin_value FROM $origin, unnest(metadata) AS t(entry)),
     d AS (SELECT object_key, entry[1] AS meta_name, entry[2] AS dest_value FROM $dest, unnest(metadata) AS t(entry))
SELECT object_key, meta_name,
       CASE WHEN dest_value IS NULL THEN 'lost' WHEN origin_value IS NULL THEN 'added' ELSE 'changed' END AS drift,
       origin_value, dest_value
FROM o FULL JOIN d USING (object_key, meta_name)
WHERE origin_value IS DISTINCT FROM dest_value
  AND object_key IN (SELECT object_key FROM origin_objects INTERSECT SELECT object_key FROM dest_objects)
