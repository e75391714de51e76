-- The 15 fields of the raw and of the clean rows.
-- uses: clean_records
SELECT 'raw' AS stage, * EXCLUDE (row_no) FROM census_records
UNION ALL
SELECT 'clean', * EXCLUDE (row_no, income_label) FROM clean_records
