-- The weight of each clean row.
-- uses: clean_records
SELECT row_no, income_label,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY income_label)) AS weight
FROM clean_records
