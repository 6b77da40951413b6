SELECT * FROM listings
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key
    ORDER BY modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST, content_md5 DESC NULLS LAST) = 1
