WITH parts AS (SELECT *, string_split(object_key, '/') AS segments FROM $sized),
     depths AS (SELECT *, unnest(range(len(segments))) AS depth FROM parts)
SELECT bucket_name, CASE WHEN depth = 0 THEN '' ELSE array_to_string(segments[1:depth], '/') || '/' END AS folder,
       depth::INT AS depth, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (depth = len(segments) - 1) AS n_direct
FROM depths GROUP BY 1, 2, 3
