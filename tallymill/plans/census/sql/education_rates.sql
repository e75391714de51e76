-- The high-income rate of each education level.
-- uses: clean_records
SELECT *, row_number() OVER (ORDER BY high_income_percent DESC, position) = 1 AS is_highest
FROM (
    SELECT education, education_num,
           row_number() OVER (ORDER BY education_num, education) AS position,
           count(*) AS total_count, sum(income_label)::BIGINT AS high_income_count,
           100 * sum(income_label) / count(*) AS high_income_percent
    FROM clean_records
    GROUP BY education, education_num
)
