SELECT object_key, copied, n_bytes, body_md5, meta FROM $synced_dest
