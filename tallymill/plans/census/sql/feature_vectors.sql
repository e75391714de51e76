-- Every respondent as standardised numbers and one-hot slots.
-- uses: census_fields, number_cells, category_cells, feature_statistics
WITH slots AS (
    SELECT feature, level, (5 + row_number() OVER (ORDER BY position, level))::INT AS slot
    FROM (SELECT feature, unnest(levels) AS level FROM feature_statistics)
    JOIN census_fields ON column_name = feature
), numbers AS (
    SELECT row_no, map(list(feature), list((coalesce(value, fill_number) - mean) / scale)) AS z
    FROM number_cells JOIN feature_statistics USING (feature)
    GROUP BY row_no
), active AS (
    SELECT row_no, list(slot ORDER BY slot) AS found
    FROM category_cells c
    JOIN feature_statistics USING (feature)
    JOIN slots s ON s.feature = c.feature AND level = coalesce(value, fill_text)
    GROUP BY row_no
)
SELECT row_no, z['age'] AS z_age, z['fnlwgt'] AS z_fnlwgt, z['education_num'] AS z_education_num,
       z['capital_gain'] AS z_capital_gain, z['capital_loss'] AS z_capital_loss,
       z['hours_per_week'] AS z_hours_per_week,
       (SELECT 6 + count(*) FROM slots)::INT AS vector_size, coalesce(found, []) AS active_slots
FROM numbers LEFT JOIN active USING (row_no)
