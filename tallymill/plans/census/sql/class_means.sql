-- Four means per income class.
-- uses: clean_records
SELECT income, count(*) AS row_count,
       round_even(100 * sum(age) / count(*), 0) / 100 AS mean_age,
       round_even(100 * sum(education_num) / count(*), 0) / 100 AS mean_education_num,
       round_even(100 * sum(hours_per_week) / count(*), 0) / 100 AS mean_hours_per_week,
       round_even(100 * sum(capital_gain) / count(*), 0) / 100 AS mean_capital_gain
FROM clean_records
GROUP BY income
