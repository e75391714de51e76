-- One row per trimmed respondent and category field, nulls included.
-- uses: trimmed_records
SELECT row_no, coalesce(income IN ('<=50K', '>50K'), false) AS is_training, feature, value
FROM trimmed_records UNPIVOT INCLUDE NULLS (
    value FOR feature
    IN (workclass, education, marital_status, occupation, relationship, race, sex, native_country)
)
