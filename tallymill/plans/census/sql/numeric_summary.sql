-- Count, mean, deviation, range and quartiles of every numeric column.
-- uses: clean_numbers
SELECT feature AS column_name, count(*) AS value_count,
       round_even(100 * sum(value) / count(*), 0) / 100 AS mean,
       round_even(100 * stddev_samp(value), 0) / 100 AS std,
       min(value)::DOUBLE AS minimum,
       quantile_cont(value::DOUBLE, 0.25) AS q1,
       quantile_cont(value::DOUBLE, 0.5) AS median,
       quantile_cont(value::DOUBLE, 0.75) AS q3,
       max(value)::DOUBLE AS maximum
FROM clean_numbers
GROUP BY feature
