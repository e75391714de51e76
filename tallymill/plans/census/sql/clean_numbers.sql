-- One row per clean row and numeric column, the label among them.
-- uses: clean_records
UNPIVOT clean_records
ON age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, income_label
INTO NAME feature VALUE value
