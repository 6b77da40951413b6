SELECT bucket_name, object_key, size_bytes, content_md5, modified_at FROM listings
