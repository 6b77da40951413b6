SELECT rule_id, origin_bucket, dest_bucket, delete_origin, alphabet
FROM sync_rules JOIN $styles ON style = lower(coalesce(prefix_style, 'all'))
WHERE origin_bucket <> dest_bucket
