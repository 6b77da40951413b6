SELECT style, prefix_id, length(alphabet) * length(alphabet) AS n_prefixes,
       alphabet[prefix_id % length(alphabet) + 1] || alphabet[prefix_id // length(alphabet) + 1] AS key_prefix
FROM (SELECT *, unnest(range(length(alphabet) * length(alphabet))) AS prefix_id FROM $styles)
