WITH endpoints AS (
    SELECT bucket_name,
           CASE WHEN cloud IS NULL OR lower(cloud) NOT IN ('s3', 'azure', 'grid') THEN 'unknown_cloud'
                WHEN lower(cloud) = 's3' AND coalesce(cloud_region, '') = '' THEN 'no_region'
                WHEN lower(cloud) = 'grid' AND coalesce(endpoint_url, '') = '' THEN 'no_endpoint'
                WHEN account_name IS NULL THEN 'no_account' END AS problem
    FROM bucket_configs
), problems AS (
    SELECT rule_id,
           CASE WHEN origin_bucket = dest_bucket THEN 'same_bucket'
                WHEN lower(prefix_style) NOT IN (SELECT style FROM $styles) THEN 'unknown_style' END AS of_arguments,
           CASE WHEN o.bucket_name IS NULL THEN 'no_config' ELSE o.problem END AS of_origin,
           CASE WHEN d.bucket_name IS NULL THEN 'no_config' ELSE d.problem END AS of_dest
    FROM sync_rules LEFT JOIN endpoints o ON o.bucket_name = origin_bucket LEFT JOIN endpoints d ON d.bucket_name = dest_bucket
)
SELECT rule_id, coalesce(of_arguments, of_origin, of_dest) AS problem,
       CASE WHEN of_arguments IS NOT NULL THEN NULL WHEN of_origin IS NOT NULL THEN 'origin'
            WHEN of_dest IS NOT NULL THEN 'dest' END AS side
FROM problems
