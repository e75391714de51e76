-- The clean table: trimmed, filled, without unusable rows and without repeats.
-- uses: trimmed_records
WITH filled AS (
    SELECT * REPLACE (
        coalesce(workclass, 'Unknown') AS workclass,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(native_country, 'Unknown') AS native_country
    )
    FROM trimmed_records
)
SELECT min(row_no) AS row_no, * EXCLUDE (row_no), (income = '>50K')::INT AS income_label
FROM filled
WHERE COLUMNS(*) IS NOT NULL AND income IN ('<=50K', '>50K')
GROUP BY ALL
