-- The records that pass validation.
-- uses: decoded_records, validation_codes
SELECT record_no, month, region, category, amount
FROM decoded_records ANTI JOIN validation_codes USING (record_no)
