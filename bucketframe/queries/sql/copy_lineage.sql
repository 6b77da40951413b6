WITH RECURSIVE arrivals AS (
    SELECT dest_bucket AS bucket_name, object_key, started_at AS arrived_at, c.bucket_name AS came_from
    FROM $copies c WHERE dest_bucket <> c.bucket_name
    QUALIFY row_number() OVER (PARTITION BY dest_bucket, object_key ORDER BY started_at, entry_id) = 1
), traces AS (
    SELECT *, arrived_at AS earliest, 1 AS hops FROM arrivals
    UNION ALL
    SELECT t.bucket_name, t.object_key, t.arrived_at, a.came_from, a.arrived_at, hops + 1
    FROM traces t JOIN arrivals a ON a.object_key = t.object_key AND a.bucket_name = t.came_from AND a.arrived_at < t.earliest
)
SELECT bucket_name, object_key, arrived_at, came_from AS source_bucket, hops FROM traces
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY hops DESC) = 1
