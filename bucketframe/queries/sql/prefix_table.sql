SELECT style AS prefix_style, key_prefix, prefix_id
FROM $prefixes WHERE style IN (SELECT lower(coalesce(prefix_style, 'all')) FROM sync_rules)
