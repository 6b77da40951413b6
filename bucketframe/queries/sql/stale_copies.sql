SELECT rule_id, object_key, o.content_md5 AS origin_md5, d.content_md5 AS dest_md5,
       o.modified_at > d.modified_at AS origin_is_newer
FROM $latest o JOIN $latest d USING (object_key)
JOIN $rules ON origin_bucket = o.bucket_name AND dest_bucket = d.bucket_name
WHERE $covered AND o.content_md5 <> d.content_md5
