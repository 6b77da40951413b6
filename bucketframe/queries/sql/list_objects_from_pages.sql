WITH fetches AS (
    SELECT bucket_name, CASE WHEN json_valid(payload) THEN payload::JSON -> 'entries' END AS entries
    FROM list_pages WHERE http_status = 200
), entries AS (
    SELECT bucket_name, unnest(json_extract(entries, '$[*]')) AS entry FROM fetches WHERE json_type(entries) = 'ARRAY'
), fields AS (
    SELECT bucket_name,
           CASE WHEN json_type(entry -> 'key') = 'VARCHAR' THEN entry ->> 'key' END AS plain_key,
           CASE WHEN json_type(entry -> 'uri') = 'VARCHAR'
                THEN regexp_extract(entry ->> 'uri', '(?s)^(?:[^/]*/){4}(.*)', 1) END AS encoded_key,
           CASE WHEN json_type(entry -> 'size') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(entry ->> 'size' AS BIGINT) END AS size_bytes
    FROM entries
), decoded AS (
    SELECT *, coalesce(plain_key, CASE WHEN NOT contains(regexp_replace(encoded_key, '%[0-9A-Fa-f]{2}', '_', 'g'), '%')
                                       THEN try(url_decode(encoded_key)) END) AS object_key
    FROM fields
)
SELECT bucket_name, object_key, max(size_bytes) AS size_bytes FROM decoded WHERE object_key <> '' GROUP BY ALL
