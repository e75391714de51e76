-- The error code of each field that fails validation.
-- uses: decoded_records
WITH codes AS (
    SELECT record_no,
           CASE WHEN NOT list_contains(keys, 'month') THEN 'missing'
                WHEN r.month IS NULL THEN 'string_type'
                WHEN NOT regexp_matches(r.month, visible) THEN 'value_error' END AS month,
           CASE WHEN NOT list_contains(keys, 'region') THEN 'missing'
                WHEN r.region IS NULL THEN 'string_type'
                WHEN r.region = '' THEN 'string_too_short' END AS region,
           CASE WHEN NOT list_contains(keys, 'amount') THEN 'missing'
                WHEN r.amount IS NULL THEN 'float_type'
                WHEN r.amount <= 0 THEN 'greater_than' END AS amount,
           CASE WHEN category_kind NOT IN ('NULL', 'VARCHAR') THEN 'string_type' END AS category
    FROM decoded_records r
    WHERE kind = 'OBJECT'
)
FROM (UNPIVOT codes ON month, region, amount, category INTO NAME field VALUE code)
UNION ALL
SELECT record_no, 'body', if(kind IS NULL, 'json_invalid', 'model_type')
FROM decoded_records
WHERE kind IS DISTINCT FROM 'OBJECT'
