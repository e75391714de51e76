-- The Gaussian kernel density of age in each income class.
-- uses: clean_records
WITH classes AS (
    SELECT income, count(*) AS class_rows, stddev_samp(age) * pow(count(*), -0.2) AS h
    FROM clean_records
    GROUP BY income
    HAVING min(age) < max(age)
), grid AS (
    SELECT i::INT AS grid_index, low + i * (high - low) / 199 AS x
    FROM range(200) steps (i),
         (SELECT min(age)::DOUBLE AS low, max(age)::DOUBLE AS high FROM clean_records)
), sums AS (
    SELECT income, grid_index, x,
           sum(n * exp(-pow((x - age) / h, 2) / 2) / (class_rows * h * sqrt(2 * pi()))) AS height
    FROM (SELECT income, age, count(*) AS n FROM clean_records GROUP BY ALL)
    JOIN classes USING (income), grid
    GROUP BY ALL
)
SELECT income, grid_index, x, if(height < 1e-300, 0, height) AS density FROM sums
