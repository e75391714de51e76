-- Cohen's d of every numeric field.
-- uses: class_moments
SELECT feature, mean_high - mean_low AS mean_difference,
       sqrt(((n_low - 1) * var_low + (n_high - 1) * var_high) / (n_low + n_high - 2)) AS pooled_std,
       mean_difference / nullif(pooled_std, 0) AS cohens_d,
       CASE WHEN abs(cohens_d) < 0.2 THEN 'very small' WHEN abs(cohens_d) < 0.5 THEN 'small'
            WHEN abs(cohens_d) < 0.8 THEN 'medium' WHEN abs(cohens_d) >= 0.8 THEN 'large'
       END AS effect_size
FROM class_moments
