WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
           unnest(list_transform(range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' '))) AS content
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place
    FROM (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256,
       n_removed / greatest(n_words, 1) AS removed_share, n_removed > 0 AS has_repeats
FROM texts LEFT JOIN kept USING (doc_id)
