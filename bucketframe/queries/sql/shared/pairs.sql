SELECT DISTINCT origin_bucket, dest_bucket FROM sync_rules WHERE origin_bucket <> dest_bucket
