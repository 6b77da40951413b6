WITH objects AS $latest, judged AS (
    SELECT *,
           EXISTS (SELECT 1 FROM objects x WHERE x.object_key = o.object_key AND x.bucket_name <> o.bucket_name
                   AND x.content_md5 = o.content_md5) AS safe,
           NOT EXISTS (SELECT 1 FROM objects x WHERE x.object_key = o.object_key
                       AND x.bucket_name <> o.bucket_name) AS sole
    FROM objects o
)
SELECT bucket_name, count(*) FILTER (safe) AS n_safe, count(*) FILTER (NOT safe AND NOT sole) AS n_unconfirmed,
       count(*) FILTER (sole) AS n_sole, coalesce(sum(size_bytes) FILTER (NOT safe), 0)::BIGINT AS bytes_at_risk
FROM judged GROUP BY bucket_name
