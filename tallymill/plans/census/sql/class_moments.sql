-- Size, mean and sample variance of each numeric field in both income classes.
-- uses: clean_numbers
SELECT feature,
       count(*) FILTER (income = '<=50K') AS n_low, count(*) FILTER (income = '>50K') AS n_high,
       avg(value) FILTER (income = '<=50K') AS mean_low,
       avg(value) FILTER (income = '>50K') AS mean_high,
       var_samp(value) FILTER (income = '<=50K') AS var_low,
       var_samp(value) FILTER (income = '>50K') AS var_high
FROM clean_numbers
WHERE feature <> 'income_label'
GROUP BY feature
