-- Frequency tables before and after cleaning.
-- uses: both_stages
SELECT stage, column_name,
       row_number() OVER (
           PARTITION BY stage, column_name ORDER BY count(*) DESC, value NULLS LAST
       ) AS position,
       value, count(*) AS row_count
FROM both_stages
UNPIVOT INCLUDE NULLS (value FOR column_name IN (income, sex, education, occupation))
GROUP BY stage, column_name, value
