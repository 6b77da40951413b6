SELECT bucket_name, object_key, size_bytes FROM listings WHERE regexp_matches(object_key, '^[a-zA-Z!_.*''()-]{2}')
