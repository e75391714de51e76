-- The numeric fields by the strength of their correlation with the label.
-- uses: correlation_matrix
SELECT *, position = 1 AND correlation IS NOT NULL AS is_strongest
FROM (
    SELECT var_x AS feature, correlation,
           (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, var_x))::INT AS position
    FROM correlation_matrix
    WHERE var_y = 'income_label' AND var_x <> var_y
)
