-- The records of a sound structure.
-- uses: checked_records
SELECT record_no, region, category, month, amount FROM checked_records WHERE error IS NULL
