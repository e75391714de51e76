-- The basic analysis's summary, without the figures that come from the model.
-- uses: filled_lines, loaded_lines
WITH loaded AS (
    SELECT count(*) AS loaded_rows, sum(15 - list_count(f))::BIGINT AS missing_cells
    FROM filled_lines
    WHERE len(f) = 15 AND len(unreadable) = 0
), filled AS (
    SELECT * REPLACE (
        coalesce(workclass, 'Unknown') AS workclass,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(native_country, 'Unknown') AS native_country
    )
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM loaded_lines)
), clean AS (
    FROM filled WHERE COLUMNS(*) IS NOT NULL AND income IN ('<=50K', '>50K')
), classes AS (
    SELECT income, count(*) AS n, avg(age) AS mean_age, avg(hours_per_week) AS mean,
           var_samp(hours_per_week) AS v
    FROM clean GROUP BY ALL
), best AS (
    SELECT education, 100 * count(*) FILTER (income = '>50K') / count(*) AS rate
    FROM clean
    GROUP BY education, education_num
    ORDER BY rate DESC, education_num, education
    LIMIT 1
), counts AS (
    SELECT (SELECT count(*) FROM filled) AS before_fill,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)) AS after_fill
)
SELECT loaded_rows, missing_cells, loaded_rows - before_fill AS duplicate_rows,
       before_fill - low.n - high.n AS rejected_rows, low.n + high.n AS clean_rows,
       clean_rows - after_fill AS remaining_duplicates, education AS top_education,
       rate AS top_education_percent, low.mean_age AS mean_age_low, high.mean_age AS mean_age_high,
       (low.mean - high.mean) / nullif(sqrt(low.v / low.n + high.v / high.n), 0) AS hours_t,
       ceil(clean_rows / 5)::BIGINT AS test_rows
FROM counts, loaded, best, classes low, classes high
WHERE low.income = '<=50K' AND high.income = '>50K'
