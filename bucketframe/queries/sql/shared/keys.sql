SELECT DISTINCT bucket_name, object_key FROM listings
