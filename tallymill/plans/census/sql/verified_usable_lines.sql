-- The filled rows of verified files that can be cleaned, repeats included.
-- uses: verified_files, loaded_lines
SELECT *, (income = '>50K')::INT AS income_label
FROM (
    SELECT * EXCLUDE (file_name, line_no) REPLACE (
        coalesce(workclass, 'Unknown') AS workclass,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(native_country, 'Unknown') AS native_country
    )
    FROM loaded_lines SEMI JOIN verified_files USING (file_name)
)
WHERE COLUMNS(*) IS NOT NULL AND income IN ('<=50K', '>50K')
