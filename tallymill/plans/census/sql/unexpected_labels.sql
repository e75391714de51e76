-- The income values that are missing or belong to neither class.
-- uses: trimmed_records
SELECT if(income IS NULL, 'missing', 'unexpected') AS kind, coalesce(income, '') AS value,
       count(*) AS row_count, min(row_no) AS first_row_no
FROM trimmed_records
WHERE income IS NULL OR income NOT IN ('<=50K', '>50K')
GROUP BY income
