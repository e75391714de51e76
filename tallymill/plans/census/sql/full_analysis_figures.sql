-- The full analysis's summary, without the figures that come from the model.
-- uses: verified_files, filled_lines, verified_usable_lines
WITH loaded AS (
    SELECT count(*) AS loaded_rows, sum(15 - list_count(f))::BIGINT AS missing_cells
    FROM filled_lines SEMI JOIN verified_files USING (file_name)
    WHERE len(f) = 15 AND len(unreadable) = 0
), clean AS (
    SELECT DISTINCT * FROM verified_usable_lines
), hours AS (
    SELECT income_label, count(*) AS n, avg(hours_per_week) AS mean, var_samp(hours_per_week) AS v
    FROM clean GROUP BY ALL
), strongest AS (
    SELECT feature
    FROM (
        UNPIVOT clean ON age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week
        INTO NAME feature VALUE value
    )
    GROUP BY feature
    HAVING min(value) < max(value)
    ORDER BY abs(corr(value, income_label)) DESC, feature
    LIMIT 1
), counts AS (
    SELECT (SELECT count(*) FROM verified_files) AS used,
           (SELECT count(*) FROM census_files) AS delivered,
           (SELECT count(*) FROM verified_usable_lines) AS usable
)
SELECT used AS files_used, delivered - used AS files_refused, loaded_rows, missing_cells,
       loaded_rows - usable AS rejected_rows, usable - low.n - high.n AS duplicate_rows,
       low.n + high.n AS clean_rows, 100 * high.n / clean_rows AS high_income_percent,
       feature AS strongest_feature,
       (high.mean - low.mean) / sqrt(low.v / low.n + high.v / high.n) AS hours_t,
       (high.mean - low.mean)
           / sqrt(((low.n - 1) * low.v + (high.n - 1) * high.v) / (clean_rows - 2)) AS hours_d,
       ceil(clean_rows / 5)::BIGINT AS test_rows
FROM counts, loaded, strongest, hours low, hours high
WHERE low.income_label = 0 AND high.income_label = 1
