SELECT bucket_name, object_key, size_bytes FROM listings WHERE starts_with(object_key, '_t')
