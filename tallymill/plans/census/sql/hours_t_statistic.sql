-- Welch's statistic of weekly hours. SQL has no t distribution for the p-value.
-- uses: class_moments
SELECT n_low, n_high, mean_low, mean_high, sqrt(var_low) AS std_low, sqrt(var_high) AS std_high,
       mean_high - mean_low AS mean_difference,
       (mean_high - mean_low) / sqrt(var_low / n_low + var_high / n_high) AS t_statistic,
       pow(var_low / n_low + var_high / n_high, 2)
           / (pow(var_low / n_low, 2) / (n_low - 1) + pow(var_high / n_high, 2) / (n_high - 1))
           AS degrees_of_freedom
FROM class_moments
WHERE feature = 'hours_per_week'
