WITH checked AS (
    SELECT *, CASE WHEN list_has_any(segments, ['', '.', '..']) OR contains(object_key, chr(0)) THEN 'bad_segment'
                   WHEN list_max(list_transform(segments, lambda s: strlen(s))) > 255 OR strlen(object_key) > 1024
                   THEN 'too_long' END AS problem
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM $origin)
)
SELECT object_key,
       coalesce(problem, CASE WHEN is_folder THEN 'is_folder' ELSE 'ok' END) AS status,
       CASE WHEN status = 'ok' THEN n_bytes END AS n_bytes, CASE WHEN status = 'ok' THEN body_md5 END AS body_md5
FROM (SELECT *, EXISTS (SELECT 1 FROM checked x WHERE x.problem IS NULL
                        AND starts_with(x.object_key, c.object_key || '/')) AS is_folder
      FROM checked c)
