WITH RECURSIVE trails AS (
    SELECT bucket_name, object_key, 0 AS round_no, NULL::BIGINT AS via_rule, [bucket_name] AS passed FROM $keys
    UNION
    SELECT dest_bucket, object_key, round_no + 1, rule_id, list_append(passed, dest_bucket)
    FROM trails JOIN $rules ON origin_bucket = bucket_name
    WHERE $covered AND NOT list_contains(passed, dest_bucket)
)
SELECT bucket_name, object_key, round_no, via_rule FROM trails
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY round_no, via_rule) = 1 AND round_no > 0
