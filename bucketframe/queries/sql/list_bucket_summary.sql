SELECT style AS prefix_style, length(alphabet) * length(alphabet) AS n_prefixes,
       count(object_key) FILTER ($covered) AS n_objects, count(object_key) - n_objects AS n_skipped
FROM $styles LEFT JOIN origin_objects ON true GROUP BY style, alphabet
