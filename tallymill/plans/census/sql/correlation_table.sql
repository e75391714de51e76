-- The correlation matrix with a column per variable.
-- uses: correlation_matrix
PIVOT (SELECT var_x AS variable, var_y, correlation FROM correlation_matrix)
ON var_y IN (
    'age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week',
    'income_label'
)
USING max(correlation)
