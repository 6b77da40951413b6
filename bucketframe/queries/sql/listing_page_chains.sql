WITH RECURSIVE pages AS (
    SELECT listing_id, marker, next_marker FROM list_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY listing_id, marker ORDER BY fetched_at DESC, next_marker DESC NULLS LAST) = 1
), visited AS (
    SELECT * FROM pages WHERE marker IS NULL
    UNION
    SELECT p.* FROM visited v JOIN pages p ON p.listing_id = v.listing_id AND p.marker = v.next_marker
), walks AS (
    SELECT v.listing_id, count(*) AS n_pages, bool_or(v.next_marker IS NULL) AS ended,
           max(v.next_marker) FILTER (p.marker IS NULL) AS resume_marker
    FROM visited v LEFT JOIN pages p ON p.listing_id = v.listing_id AND p.marker = v.next_marker GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN n_pages IS NULL THEN 'no_first_page' WHEN ended THEN 'complete'
            WHEN resume_marker IS NOT NULL THEN 'broken' ELSE 'loop' END AS outcome,
       coalesce(n_pages, 0) AS n_pages,
       (SELECT count(*) FROM pages p WHERE p.listing_id = l.listing_id) - coalesce(n_pages, 0) AS n_stray, resume_marker
FROM (SELECT DISTINCT listing_id FROM list_pages) l LEFT JOIN walks USING (listing_id)
