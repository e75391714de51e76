-- Box-plot figures per field and income class.
-- uses: clean_numbers
WITH boxes AS (
    SELECT feature, income, quantile_cont(value::DOUBLE, 0.25) AS q1,
           quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM clean_numbers
    WHERE feature IN ('hours_per_week', 'age', 'education_num')
    GROUP BY feature, income
)
SELECT feature, income, count(*) AS row_count, q1, median, q3,
       min(value) FILTER (value >= low_fence) AS lower_whisker,
       max(value) FILTER (value <= high_fence) AS upper_whisker,
       count(*) FILTER (value < low_fence) AS low_outliers,
       count(*) FILTER (value > high_fence) AS high_outliers
FROM clean_numbers JOIN boxes USING (feature, income)
GROUP BY ALL
