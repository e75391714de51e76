-- Each record with its first fault of structure, if any.
-- uses: decoded_records
WITH tested AS (
    SELECT *,
           [k FOR k IN ['region', 'category', 'amount', 'month'] IF NOT list_contains(keys, k)]
               AS absent,
           CASE WHEN regexp_matches(region, visible) IS NOT TRUE THEN 'region'
                WHEN regexp_matches(category, visible) IS NOT TRUE THEN 'category'
                WHEN regexp_matches(month, visible) IS NOT TRUE THEN 'month' END AS bad_text,
           row_number() OVER (PARTITION BY source_file ORDER BY record_no) AS position
    FROM decoded_records
)
SELECT *,
       CASE WHEN kind IS NULL THEN 'bad_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN len(absent) > 0 THEN 'missing_keys'
            WHEN bad_text IS NOT NULL THEN 'bad_text'
            WHEN amount IS NULL THEN 'bad_amount' END AS error
FROM tested
