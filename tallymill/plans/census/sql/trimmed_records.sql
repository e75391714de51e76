-- The stored respondents with Unicode white space stripped from their texts.
SELECT row_no, age, workclass, fnlwgt, education, education_num, marital_status, occupation,
       relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income
FROM (
    SELECT row_no, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
           regexp_replace(
               COLUMNS([
                   'workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race',
                   'sex', 'native_country', 'income'
               ]),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
           )
    FROM census_records
)
