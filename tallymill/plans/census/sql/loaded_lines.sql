-- The well-formed lines as typed rows.
-- uses: filled_lines
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS age, f[2] AS workclass,
       TRY_CAST(f[3] AS BIGINT) AS fnlwgt, f[4] AS education,
       TRY_CAST(f[5] AS BIGINT) AS education_num, f[6] AS marital_status, f[7] AS occupation,
       f[8] AS relationship, f[9] AS race, f[10] AS sex, TRY_CAST(f[11] AS BIGINT) AS capital_gain,
       TRY_CAST(f[12] AS BIGINT) AS capital_loss, TRY_CAST(f[13] AS BIGINT) AS hours_per_week,
       f[14] AS native_country, f[15] AS income
FROM filled_lines
WHERE len(f) = 15 AND len(unreadable) = 0
