-- The workclasses of at least 100 respondents by high-income rate.
-- uses: clean_records
SELECT *,
       if(included, row_number() OVER (ORDER BY high_income_percent DESC, workclass), NULL)
           AS position
FROM (
    SELECT workclass, count(*) AS sample_count, count(*) >= 100 AS included,
           if(count(*) >= 100, 100 * sum(income_label) / count(*), NULL) AS high_income_percent
    FROM clean_records
    GROUP BY workclass
)
