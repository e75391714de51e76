-- Pearson's r for each pair of numeric fields, over the raw rows that have both.
-- uses: census_fields
WITH cells AS (
    FROM (
        FROM census_records UNPIVOT INCLUDE NULLS (
            value FOR column_name
            IN (age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week)
        )
    ) JOIN census_fields USING (column_name)
)
SELECT x.column_name AS var_x, y.column_name AS var_y,
       count(*) FILTER (x.value IS NOT NULL AND y.value IS NOT NULL) AS pair_count,
       if(isfinite(corr(x.value, y.value)), corr(x.value, y.value), NULL) AS correlation
FROM cells x JOIN cells y ON x.row_no = y.row_no AND x.position < y.position
GROUP BY ALL
