coalesce(array_to_string(list_transform($metadata, lambda e: e[1] || '=' || e[2]), ';'), '')
