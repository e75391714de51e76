-- The clean table when repeats go before nulls are filled.
-- uses: trimmed_records
WITH filled AS (
    SELECT * REPLACE (
        coalesce(workclass, 'Unknown') AS workclass,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(native_country, 'Unknown') AS native_country
    )
    FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM trimmed_records GROUP BY ALL)
), twins AS (
    SELECT list(row_no) AS row_nos, * EXCLUDE (row_no)
    FROM filled
    WHERE COLUMNS(*) IS NOT NULL AND income IN ('<=50K', '>50K')
    GROUP BY ALL
)
SELECT unnest(row_nos) AS row_no, * EXCLUDE (row_nos), len(row_nos) > 1 AS equal_after_fill
FROM twins
